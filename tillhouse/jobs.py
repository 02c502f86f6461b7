"""Registry of all jobs. Each job is a function that takes a SparkSession and a data directory."""

from tillhouse.plans.analytics.activity import (
    cart_conversion,
    delivery_lead_times,
    price_change_impact,
)
from tillhouse.plans.analytics.customers import customer_spend_ranking, linked_accounts
from tillhouse.plans.analytics.orders import cohort_retention, daily_order_backlog
from tillhouse.plans.analytics.products import (
    bought_together,
    cart_stock_shortfall,
    frequent_product_sets,
    product_rating_summary,
)
from tillhouse.plans.analytics.sales import (
    approx_distinct_buyers,
    approx_order_value_quantiles,
    largest_order_per_month,
    monthly_category_margin,
    top_sellers_per_month,
)
from tillhouse.plans.changes.batches import (
    apply_cart_changes,
    apply_deliveries,
    apply_feedback_edits,
    apply_order_changes,
    apply_price_changes,
    apply_stock_changes,
    guarded_update,
    merge_order_changes,
    merge_orderline_changes,
    verify_feedback,
)
from tillhouse.plans.changes.bulk_edits import (
    advance_order_status,
    delete_where,
    update_where,
)
from tillhouse.plans.changes.erasure import erase_dormant_customers
from tillhouse.plans.changes.statements import edit_shop, validated_update
from tillhouse.plans.derived.recompute import (
    derive_cart_count,
    derive_order_totals,
    derive_product_price,
    derive_sales_and_stock,
    derive_total_paid,
)
from tillhouse.plans.derived.snapshots import typed_scan, write_snapshot
from tillhouse.plans.loads.preparation import assign_ids, insert_defaults
from tillhouse.plans.loads.tables import (
    load_cartlines,
    load_categories,
    load_customers,
    load_feedback,
    load_orderlines,
    load_orders,
    load_products,
    validated_load,
)
from tillhouse.plans.models.demand import forecast_category_demand
from tillhouse.plans.models.ratings import predict_ratings, rate_from_comments
from tillhouse.plans.models.recommendations import recommend_products
from tillhouse.plans.models.segments import segment_customers
from tillhouse.plans.quality.audits import audit_change_log
from tillhouse.plans.quality.incoming import (
    check_not_null,
    check_rules,
    check_type_bounds,
    check_unique,
)
from tillhouse.plans.quality.reconciliation import (
    reconcile_cart_counts,
    reconcile_deliveries,
    reconcile_order_totals,
    reconcile_stock,
)
from tillhouse.plans.quality.stored import check_delete_restrict, check_foreign_keys
from tillhouse.plans.reports.calls import (
    best_sellers,
    order_detail,
    purchase_history,
    search_products,
    sql_table_functions,
)
from tillhouse.plans.reports.standard import (
    category_by_price,
    category_list,
    category_sales_ranking,
    category_sales_with_stock,
    cheapest_by_manufacturer,
    largest_order,
    product_reviews,
    products_by_name_and_size,
    products_by_spec,
    publish_reports,
    sold_out_products,
)
from tillhouse.plans.reports.views import sql_shop_views
from tillhouse.plans.workflows.build import build_shop
from tillhouse.plans.workflows.orders import fulfil_orders, replay_change_log
from tillhouse.streaming.carts import stream_cart_contents, stream_cart_sessions
from tillhouse.streaming.figures import (
    stream_cart_count,
    stream_change_log,
    stream_hourly_sales,
    stream_order_totals,
    stream_shop,
    stream_stock,
    stream_total_paid,
)
from tillhouse.streaming.inserts import stream_screen_inserts
from tillhouse.streaming.products import (
    approx_trending_products,
    stream_sold_out_alerts,
)
from tillhouse.streaming.reviews import (
    stream_live_review_gate,
    stream_verified_feedback,
)

__all__ = [
    "advance_order_status",
    "apply_cart_changes",
    "apply_deliveries",
    "apply_feedback_edits",
    "apply_order_changes",
    "apply_price_changes",
    "apply_stock_changes",
    "approx_distinct_buyers",
    "approx_order_value_quantiles",
    "approx_trending_products",
    "assign_ids",
    "audit_change_log",
    "best_sellers",
    "bought_together",
    "build_shop",
    "cart_conversion",
    "cart_stock_shortfall",
    "category_by_price",
    "category_list",
    "category_sales_ranking",
    "category_sales_with_stock",
    "cheapest_by_manufacturer",
    "check_delete_restrict",
    "check_foreign_keys",
    "check_not_null",
    "check_rules",
    "check_type_bounds",
    "check_unique",
    "cohort_retention",
    "customer_spend_ranking",
    "daily_order_backlog",
    "delete_where",
    "delivery_lead_times",
    "derive_cart_count",
    "derive_order_totals",
    "derive_product_price",
    "derive_sales_and_stock",
    "derive_total_paid",
    "edit_shop",
    "erase_dormant_customers",
    "forecast_category_demand",
    "frequent_product_sets",
    "fulfil_orders",
    "guarded_update",
    "insert_defaults",
    "largest_order",
    "largest_order_per_month",
    "linked_accounts",
    "load_cartlines",
    "load_categories",
    "load_customers",
    "load_feedback",
    "load_orderlines",
    "load_orders",
    "load_products",
    "merge_order_changes",
    "merge_orderline_changes",
    "monthly_category_margin",
    "order_detail",
    "predict_ratings",
    "price_change_impact",
    "product_rating_summary",
    "product_reviews",
    "products_by_name_and_size",
    "products_by_spec",
    "publish_reports",
    "purchase_history",
    "rate_from_comments",
    "recommend_products",
    "reconcile_cart_counts",
    "reconcile_deliveries",
    "reconcile_order_totals",
    "reconcile_stock",
    "replay_change_log",
    "search_products",
    "segment_customers",
    "sold_out_products",
    "sql_shop_views",
    "sql_table_functions",
    "stream_cart_contents",
    "stream_cart_count",
    "stream_cart_sessions",
    "stream_change_log",
    "stream_hourly_sales",
    "stream_live_review_gate",
    "stream_order_totals",
    "stream_screen_inserts",
    "stream_shop",
    "stream_sold_out_alerts",
    "stream_stock",
    "stream_total_paid",
    "stream_verified_feedback",
    "top_sellers_per_month",
    "typed_scan",
    "update_where",
    "validated_load",
    "validated_update",
    "verify_feedback",
    "write_snapshot",
]
