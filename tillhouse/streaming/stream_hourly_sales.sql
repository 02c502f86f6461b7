SELECT
    ts::DATE AS sale_date,
    hour(ts)::INTEGER AS sale_hour,
    categoryid,
    sum(units)::BIGINT AS net_units,
    sum(units * product_price)::BIGINT AS net_value
FROM line_images JOIN priced USING (productid)
GROUP BY ALL
