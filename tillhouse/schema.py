"""Schemas and integrity constraints for the shop's tables and input logs.

Parquet enforces no constraints, so they are declared here once and translated into Spark
expressions by the loading and validation operators.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
SMALLINT = ShortType()
TEXT = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()

# Order statuses, in lifecycle order.
NEW_ORDER = "new order"
DELIVERED = "delivered"
ORDER_STATUSES = (NEW_ORDER, "order placed", "in transit", DELIVERED)

# Allowed values for the other enum columns.
PAYMENT_METHODS = ("COD", "bank transfer")
GENDERS = ("F", "M")
MEDIA_KINDS = ("image", "video")

# Sentinel default that resolves to the date the row was submitted.
SENT_DATE_PLACEHOLDER = "<day sent>"


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class Field:
    """Column definition for a shop table.

    Attributes:
        required: whether the column is NOT NULL.
        limit: the maximum string length in code points, excluding trailing spaces.
        default: the default value, as a string, used when an insert omits the column.
        parent: the referenced table, if the column is a foreign key.
        derived: whether the column is computed, and therefore absent from exports.
        writable: whether an insert may supply a value.
        secret: whether the value is sensitive and excluded from quarantine tables and reports.
    """

    name: str
    type: DataType
    required: bool = False
    limit: int | None = None
    default: str | None = None
    parent: str | None = None
    derived: bool = False
    writable: bool = True
    secret: bool = False


@dataclass(frozen=True)
class Table:
    """Schema and constraints of a shop table.

    Attributes:
        key: the primary key. A single-column key is an auto-generated id.
        unique: the columns of the unique constraint checked on insert.
        checks: SQL CHECK constraints by name. A row violates a constraint only if the condition
            is false, so a null operand passes.
    """

    name: str
    key: tuple[str, ...]
    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)

    def __getitem__(self, name: str) -> Field:
        return {column.name: column for column in self.fields}[name]

    @property
    def generated_id(self) -> str | None:
        return self.key[0] if len(self.key) == 1 else None

    @property
    def exported(self) -> tuple[Field, ...]:
        return tuple(column for column in self.fields if not column.derived)

    @property
    def derived(self) -> tuple[Field, ...]:
        return tuple(column for column in self.fields if column.derived)

    @property
    def writable(self) -> tuple[Field, ...]:
        return tuple(column for column in self.fields if column.writable)

    @property
    def foreign_keys(self) -> tuple[Field, ...]:
        return tuple(column for column in self.fields if column.parent)

    @property
    def export_schema(self) -> StructType:
        return struct_of(**{column.name: column.type for column in self.exported})


CATEGORIES = Table(
    "categories",
    key=("categoryid",),
    fields=(
        Field("categoryid", BIGINT, required=True, writable=False),
        Field("category_name", TEXT, required=True, limit=50),
    ),
)

PRODUCTS = Table(
    "products",
    key=("productid",),
    fields=(
        Field("productid", BIGINT, required=True, writable=False),
        Field("categoryid", BIGINT, required=True, parent="categories"),
        Field("product_name", TEXT, required=True, limit=50),
        Field("chip", TEXT, limit=50),
        Field("memory", INT),
        Field("storage", INT),
        Field("display_size", DecimalType(4, 2)),
        Field("discount", INT, required=True, default="0"),
        Field("original_price", BIGINT, required=True),
        Field("import_price", BIGINT, required=True),
        Field("manufacturer", TEXT, limit=50),
        Field("opening_stock", BIGINT, writable=False),
        Field("product_price", BIGINT, derived=True, writable=False),
        Field("total_sale", BIGINT, default="0", derived=True, writable=False),
        Field("stock", BIGINT, default="0", derived=True),
    ),
    checks={
        "original_price": "original_price > import_price",
        "discount": "discount BETWEEN 0 AND 99",
    },
)

CUSTOMERS = Table(
    "customers",
    key=("customerid",),
    unique=("username",),
    fields=(
        Field("customerid", BIGINT, required=True, writable=False),
        Field("first_name", TEXT, required=True, limit=50),
        Field("last_name", TEXT, required=True, limit=50),
        Field("address", TEXT, required=True, limit=50),
        Field("email", TEXT, limit=50),
        Field("phone", TEXT, required=True, limit=10),
        Field("bank_name", TEXT, limit=15),
        Field("bank_account", TEXT, limit=15),
        Field("username", TEXT, required=True, limit=50),
        Field("password", TEXT, required=True, limit=50, secret=True),
        Field("dob", DATE),
        Field("gender", TEXT, limit=1),
        Field("cart_count", BIGINT, default="0", derived=True),
        Field("total_paid", BIGINT, default="0", derived=True, writable=False),
    ),
    checks={
        "gender": f"gender IN {GENDERS}",
        "cart_count": "cart_count >= 0",
    },
)

ORDERS = Table(
    "orders",
    key=("orderid",),
    fields=(
        Field("orderid", BIGINT, required=True, writable=False),
        Field("customerid", BIGINT, parent="customers"),
        Field("order_date", DATE, required=True, default=SENT_DATE_PLACEHOLDER),
        Field("order_status", TEXT, limit=30, default=NEW_ORDER),
        Field("payment_method", TEXT, required=True, limit=20, default="bank transfer"),
        Field("order_price", BIGINT, default="0", derived=True, writable=False),
        Field("order_count", BIGINT, default="0", derived=True, writable=False),
    ),
    checks={
        "order_status": f"order_status IN {ORDER_STATUSES}",
        "payment_method": f"payment_method IN {PAYMENT_METHODS}",
    },
)

ORDERLINES = Table(
    "orderlines",
    key=("orderid", "productid"),
    unique=("orderid", "productid"),
    fields=(
        Field("orderid", BIGINT, required=True, parent="orders"),
        Field("productid", BIGINT, required=True, parent="products"),
        Field("quantity", SMALLINT, required=True),
    ),
    checks={"quantity": "quantity > 0"},
)

CARTLINES = Table(
    "cartlines",
    key=("customerid", "productid"),
    unique=("customerid", "productid"),
    fields=(
        Field("customerid", BIGINT, required=True, parent="customers"),
        Field("productid", BIGINT, required=True, parent="products"),
        Field("quantity", INT, required=True),
    ),
    checks={"quantity": "quantity > 0"},
)

FEEDBACK = Table(
    "feedback",
    key=("customerid", "productid"),
    unique=("customerid", "productid"),
    fields=(
        Field("customerid", BIGINT, required=True, parent="customers"),
        Field("productid", BIGINT, required=True, parent="products"),
        Field("rate", SMALLINT, required=True),
        Field("comments", TEXT, limit=200),
        Field("feedback_date", DATE, default=SENT_DATE_PLACEHOLDER),
        Field("media1", TEXT, limit=50),
        Field("media2", TEXT, limit=50),
        Field("purchased_date", DATE, derived=True, writable=False),
    ),
    checks={
        "rate": "rate BETWEEN 1 AND 5",
        "media1": f"media1 IN {MEDIA_KINDS}",
        "media2": f"media2 IN {MEDIA_KINDS}",
    },
)

# Review columns that the author supplies and may edit later.
REVIEW_CONTENT_COLUMNS = ("rate", "comments", "media1", "media2")

# In dependency order: parent tables precede the tables that reference them.
TABLES = {
    table.name: table
    for table in (
        CATEGORIES,
        PRODUCTS,
        CUSTOMERS,
        ORDERS,
        ORDERLINES,
        CARTLINES,
        FEEDBACK,
    )
}


@dataclass(frozen=True)
class Log:
    """Definition of an input log.

    `id` names the column that orders the rows. Rows may arrive out of order and more than once;
    rows with the same id are exact duplicates.
    """

    name: str
    id: str
    schema: StructType


ROW_IMAGE = struct_of(
    quantity=INT,
    order_date=DATE,
    order_status=TEXT,
    payment_method=TEXT,
    discount=INT,
    original_price=BIGINT,
    import_price=BIGINT,
)

CHANGES = Log(
    "shop_changes",
    id="seq",
    schema=struct_of(
        seq=BIGINT,
        ts=TIMESTAMP,
        received_at=TIMESTAMP,
        table_name=TEXT,
        op=TEXT,
        old_orderid=BIGINT,
        old_customerid=BIGINT,
        old_productid=BIGINT,
        old_row=ROW_IMAGE,
        new_orderid=BIGINT,
        new_customerid=BIGINT,
        new_productid=BIGINT,
        new_row=ROW_IMAGE,
    ),
)

INSERTS = Log(
    "shop_inserts",
    id="row_id",
    schema=struct_of(
        row_id=BIGINT,
        statement_id=BIGINT,
        ts=TIMESTAMP,
        table_name=TEXT,
        categoryid=BIGINT,
        customerid=BIGINT,
        orderid=BIGINT,
        productid=BIGINT,
        cells=ArrayType(struct_of(col=TEXT, val=TEXT)),
    ),
)

SUBMISSIONS = Log(
    "review_submissions",
    id="submission_id",
    schema=struct_of(
        submission_id=BIGINT,
        ts=TIMESTAMP,
        op=TEXT,
        customerid=BIGINT,
        productid=BIGINT,
        rate=SMALLINT,
        comments=TEXT,
        media1=TEXT,
        media2=TEXT,
    ),
)

CALLS = Log(
    "shop_calls",
    id="call_id",
    schema=struct_of(
        call_id=BIGINT,
        ts=TIMESTAMP,
        function_name=TEXT,
        arg_text=TEXT,
        arg_orderid=BIGINT,
    ),
)

PASSWORD_REQUESTS = Log(
    "password_requests",
    id="request_id",
    schema=struct_of(
        request_id=BIGINT,
        ts=TIMESTAMP,
        username=TEXT,
        old_password=TEXT,
        new_password=TEXT,
    ),
)
