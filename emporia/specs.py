"""Dataset specifications: one declaration per landed entity.

Every raw extract lands as text.  A :class:`DatasetSpec` names the entity,
its business columns in landed order (which is also fingerprint order), the
type each column takes once cleaned, and the key that identifies a row.
Raw and typed schemas are derived from it, so a new dataset is added by
declaring one more spec.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import types as T

TEXT = "string"
INT = "int"
DOUBLE = "double"
TS = "timestamp_ntz"
FLAG = "flag"
MONEY = "money"

LANDING_COLUMNS = ("load_batch", "arrival_no")


@dataclass(frozen=True)
class DatasetSpec:
    """Declared shape of one landed dataset."""

    name: str
    raw_table: str
    columns: tuple[tuple[str, str], ...]
    keys: tuple[str, ...]
    hash_fields: tuple[str, ...] = field(default=())

    @property
    def business_columns(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def types(self) -> dict[str, str]:
        return dict(self.columns)

    @property
    def fingerprint_fields(self) -> list[str]:
        return list(self.hash_fields) if self.hash_fields else self.business_columns

    def raw_schema(self) -> T.StructType:
        """All business columns as text, then the two landing columns."""
        fields = [T.StructField(c, T.StringType(), True) for c in self.business_columns]
        fields.append(T.StructField("load_batch", T.IntegerType(), True))
        fields.append(T.StructField("arrival_no", T.LongType(), True))
        return T.StructType(fields)

    def typed_schema(self) -> T.StructType:
        """Business columns in their cleaned types."""
        mapping = {
            TEXT: T.StringType(),
            INT: T.IntegerType(),
            DOUBLE: T.DoubleType(),
            TS: T.TimestampNTZType(),
            FLAG: T.IntegerType(),
            MONEY: T.DecimalType(13, 2),
        }
        return T.StructType([T.StructField(c, mapping[t], True) for c, t in self.columns])


ORDERS = DatasetSpec(
    name="orders",
    raw_table="raw_orders",
    columns=(
        ("order_id", TEXT),
        ("user_name", TEXT),
        ("order_status", TEXT),
        ("order_date", TS),
        ("order_approved_date", TS),
        ("pickup_date", TS),
        ("delivered_date", TS),
        ("estimated_time_delivery", TS),
    ),
    keys=("order_id",),
)

ORDER_ITEMS = DatasetSpec(
    name="order_items",
    raw_table="raw_order_items",
    columns=(
        ("order_id", TEXT),
        ("order_item_id", INT),
        ("product_id", TEXT),
        ("seller_id", TEXT),
        ("pickup_limit_date", TS),
        ("price", DOUBLE),
        ("shipping_cost", DOUBLE),
    ),
    keys=("order_id", "order_item_id"),
)

PAYMENTS = DatasetSpec(
    name="payments",
    raw_table="raw_payments",
    columns=(
        ("order_id", TEXT),
        ("payment_sequential", INT),
        ("payment_type", TEXT),
        ("payment_installments", INT),
        ("payment_value", DOUBLE),
    ),
    keys=("order_id", "payment_sequential"),
)

PRODUCTS = DatasetSpec(
    name="products",
    raw_table="raw_products",
    columns=(
        ("product_id", TEXT),
        ("product_category", TEXT),
        ("product_name_length", INT),
        ("product_description_length", INT),
        ("product_photos_qty", INT),
        ("product_weight_g", INT),
        ("product_length_cm", INT),
        ("product_height_cm", INT),
        ("product_width_cm", INT),
    ),
    keys=("product_id",),
)

SELLERS = DatasetSpec(
    name="sellers",
    raw_table="raw_sellers",
    columns=(
        ("seller_id", TEXT),
        ("seller_zip_code", TEXT),
        ("seller_city", TEXT),
        ("seller_state", TEXT),
    ),
    keys=("seller_id",),
)

USERS = DatasetSpec(
    name="users",
    raw_table="raw_users",
    columns=(
        ("user_name", TEXT),
        ("customer_zip_code", TEXT),
        ("customer_city", TEXT),
        ("customer_state", TEXT),
    ),
    keys=("user_name",),
)

FEEDBACK = DatasetSpec(
    name="feedback",
    raw_table="raw_feedback",
    columns=(
        ("feedback_id", TEXT),
        ("order_id", TEXT),
        ("feedback_score", INT),
        ("feedback_form_sent_date", TS),
        ("feedback_answer_date", TS),
    ),
    keys=("feedback_id",),
)

# Rating content without the rating id: re-sent ratings that arrive under a
# new id keep this fingerprint, which is what content-based promotion needs.
FEEDBACK_CONTENT_FIELDS = (
    "order_id",
    "feedback_score",
    "feedback_form_sent_date",
    "feedback_answer_date",
)

SESSIONS = DatasetSpec(
    name="sessions",
    raw_table="raw_sessions",
    columns=(
        ("Administrative", INT),
        ("Administrative_Duration", DOUBLE),
        ("Informational", INT),
        ("Informational_Duration", DOUBLE),
        ("ProductRelated", INT),
        ("ProductRelated_Duration", DOUBLE),
        ("BounceRates", DOUBLE),
        ("ExitRates", DOUBLE),
        ("PageValues", DOUBLE),
        ("SpecialDay", DOUBLE),
        ("Month", TEXT),
        ("OperatingSystems", INT),
        ("Browser", INT),
        ("Region", INT),
        ("TrafficType", INT),
        ("VisitorType", TEXT),
        ("Weekend", FLAG),
        ("Revenue", FLAG),
    ),
    keys=("md5_hash",),
)

COMMERCE_SPECS = (ORDERS, ORDER_ITEMS, PAYMENTS, PRODUCTS, SELLERS, USERS, FEEDBACK)
SPECS = {s.name: s for s in COMMERCE_SPECS + (SESSIONS,)}


def exact_amounts(spec: DatasetSpec) -> DatasetSpec:
    """``spec`` with its decimal numbers read as exact amounts in cents instead of doubles."""
    return replace(spec, columns=tuple((c, MONEY if t == DOUBLE else t) for c, t in spec.columns))
