"""Validate and apply customer requests: new reviews, review edits and password changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.incremental.base import Maintainer
from tillhouse.incremental.books import find_later_stored_rows
from tillhouse.operators import mutations
from tillhouse.operators.constraints import (
    MISSING_ROW,
    validate_reviews,
    reject_where,
    raw_column_name,
)
from tillhouse.operators.derive import with_purchased_date
from tillhouse.operators.joins import broadcast_if_small, union_by_name, with_match_flag
from tillhouse.schema import (
    CUSTOMERS,
    FEEDBACK,
    PASSWORD_REQUESTS,
    REVIEW_CONTENT_COLUMNS,
    SUBMISSIONS,
)
from tillhouse.shop import SHOP
from tillhouse.sources.readers import read_log
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Append, Create, Upsert, Write


def get_new_reviews(submissions: DataFrame) -> DataFrame:
    """Return inserted reviews as submitted, with the submission date as `feedback_date`."""
    return submissions.filter(F.col("op") == "INSERT").select(
        "submission_id",
        *FEEDBACK.key,
        *REVIEW_CONTENT_COLUMNS,
        F.to_date("ts").alias("feedback_date"),
    )


class VerifiedReviewMaintainer(Maintainer):
    """Accepts or rejects new reviews based only on whether a matching delivered purchase exists."""

    logs = (SUBMISSIONS,)

    def opening(self) -> list[Write]:
        schema = (
            "submission_id BIGINT, customerid BIGINT, productid BIGINT, rate SMALLINT, "
            "comments STRING, media1 STRING, media2 STRING, feedback_date DATE, purchased_date DATE"
        )
        return [Create("accepted_reviews", schema), Create("refused_reviews", schema)]

    def relevant(self, rows: DataFrame) -> DataFrame:
        return get_new_reviews(rows)

    def update(self, batch: DataFrame) -> list[Write]:
        reviews = materialize(self.dated(batch))
        return [
            Append("accepted_reviews", reviews.filter("purchased_date IS NOT NULL")),
            Append("refused_reviews", reviews.filter("purchased_date IS NULL")),
        ]

    def result(self) -> DataFrame:
        accepted = self.store.read("accepted_reviews").withColumn(
            "accepted", F.lit(True)
        )
        rejected = self.store.read("refused_reviews").withColumn(
            "accepted", F.lit(False)
        )
        return accepted.union(rejected)

    def dated(self, reviews: DataFrame) -> DataFrame:
        """Add `purchased_date` to the reviews."""
        return with_purchased_date(reviews, self.shop.orders, self.shop.orderlines)


class ReviewEditMaintainer(Maintainer):
    """Applies the latest valid edit to each stored review. Rejected edits leave it unchanged."""

    logs = (SUBMISSIONS,)
    owner = SHOP

    def open(self) -> None:
        schema = "customerid BIGINT, productid BIGINT, last_edit BIGINT"
        initial_writes = (
            []
            if "review_versions" in self.store
            else [Create("review_versions", schema)]
        )
        self.shop = self.shop.imported(
            self.store, *initial_writes, feedback=["purchased_date"]
        )

    def relevant(self, rows: DataFrame) -> DataFrame:
        return rows.filter("op = 'UPDATE'").select(
            "submission_id", *FEEDBACK.key, *REVIEW_CONTENT_COLUMNS
        )

    def update(self, batch: DataFrame) -> list[Write]:
        key = list(FEEDBACK.key)
        reviews = self.store.read("feedback", broadcast_if_small(batch.select(key)))
        reviews = reviews.select(*key, "feedback_date")
        edits = with_match_flag(
            validate_reviews(batch, self.shop), reviews.select(key), "_stored"
        )
        edits = materialize(reject_where(edits, ~F.col("_stored"), MISSING_ROW, "key"))

        latest_edits = (
            edits.filter("outcome IS NULL")
            .groupBy(key)
            .agg(
                F.max(
                    F.struct("submission_id", *REVIEW_CONTENT_COLUMNS, "purchased_date")
                ).alias("edit")
            )
            .select(*key, "edit.*")
            .join(self.store.read("review_versions"), key, "left")
            .filter("last_edit IS NULL OR submission_id > last_edit")
        )
        raw_columns = [
            F.col(raw_column_name(name)).alias(name) for name in REVIEW_CONTENT_COLUMNS
        ]
        outcomes = edits.select("submission_id", *key, *raw_columns, "outcome", "rule")
        return [
            Upsert(
                "feedback",
                latest_edits.join(reviews, key).drop("submission_id", "last_edit"),
                key,
            ),
            Upsert(
                "review_versions",
                latest_edits.selectExpr(*key, "submission_id AS last_edit"),
                key,
            ),
            Append("refused_review_edits", outcomes.dropna(subset="outcome")),
        ]

    def result(self) -> DataFrame:
        columns = (
            *FEEDBACK.key,
            *REVIEW_CONTENT_COLUMNS,
            "feedback_date",
            "purchased_date",
        )
        edited_keys = self.store.read("review_versions").select(*FEEDBACK.key)
        return with_match_flag(
            self.store.read("feedback").select(*columns), edited_keys, "edited"
        )


class PasswordMaintainer(Maintainer):
    """Maintains customers' current passwords and the outcome of each password change request.

    A late-arriving request causes the account's later requests to be reprocessed. Passwords are
    never stored with the outcomes, so those requests are reread from their source directories.
    """

    logs = (PASSWORD_REQUESTS,)
    owner = SHOP

    def open(self) -> None:
        self.shop = self.shop.imported(self.store, customers=[])

    def relevant(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(
            "request_id",
            "username",
            "old_password AS expected",
            "new_password AS replacement",
        )

    def update(self, batch: DataFrame) -> list[Write]:
        data_dirs = sorted(
            {*self.store.notes.get("request_folders", []), self.data_dir}
        )
        self.store.notes["request_folders"] = data_dirs
        customers = self.shop.customers
        if "password_outcomes" in self.store:
            stale_outcomes = materialize(
                find_later_stored_rows(self.result(), batch, "username", "request_id")
            )
            if not stale_outcomes.isEmpty():
                customers, requests_to_replay = self._rewound(stale_outcomes, data_dirs)
                batch = batch.unionByName(requests_to_replay)
        update = mutations.guarded_update(
            customers, batch, "username", CUSTOMERS["password"]
        )
        return [
            Upsert("customers", update.changed, CUSTOMERS.key),
            Upsert("password_outcomes", update.outcomes, ["request_id"]),
        ]

    def result(self) -> DataFrame:
        return self.store.read("password_outcomes")

    def _rewound(
        self, stale_outcomes: DataFrame, data_dirs: list[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return customers rolled back to before the requests to replay, plus those requests."""
        logs = union_by_name(
            read_log(self.store.spark, data_dir, PASSWORD_REQUESTS)
            for data_dir in data_dirs
        )
        requests = self.relevant(logs).join(
            stale_outcomes.drop("username"), "request_id"
        )
        requests = materialize(requests.distinct())
        if requests.count() < stale_outcomes.count():
            raise LookupError(
                f"a late request precedes others that are no longer in {data_dirs}"
            )
        # Each account's first successful request holds its previous password in `expected`.
        previous_passwords = (
            requests.filter(F.col("outcome") == mutations.UPDATED)
            .groupBy("username")
            .agg(F.min_by("expected", "request_id").alias("earlier"))
        )
        customers = self.shop.customers.join(previous_passwords, "username", "left")
        customers = customers.withColumn("password", F.coalesce("earlier", "password"))
        return customers.select(self.shop.customers.columns), requests.drop("outcome")
