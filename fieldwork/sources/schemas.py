"""Declared schemas of the input tables. Types are never inferred."""

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

_TYPES = {"BIGINT": LongType(), "INT": IntegerType(), "STRING": StringType(),
          "DOUBLE": DoubleType(), "TIMESTAMP": TimestampType(), "BOOLEAN": BooleanType()}


def _schema(columns: str) -> StructType:
    """A StructType from 'name TYPE, name TYPE, ...' (flat columns of the types above)."""
    fields = []
    for part in columns.split(","):
        name, type_name = part.split()
        fields.append(StructField(name, _TYPES[type_name], True))
    return StructType(fields)

PERSONS = _schema(
    "id BIGINT, x INT, y INT, name STRING, age INT, email STRING, handshake STRING")
ACTIVATIONS = _schema(
    "id BIGINT, x INT, y INT, name STRING, age INT, email STRING, "
    "activated_at TIMESTAMP, received_at TIMESTAMP")
# A people table without the self-reported flag, as produced by the generator.
PEOPLE = _schema("id BIGINT, x INT, y INT, name STRING, age INT, email STRING")
HANDSHAKE = _schema(
    "id BIGINT, x INT, y INT, name STRING, age INT, email STRING, activated STRING")
SHOPPERS = _schema("id BIGINT, name STRING, age INT, country_code INT, salary INT")
PURCHASES = _schema(
    "trans_id BIGINT, cust_id BIGINT, trans_total INT, num_items INT, trans_desc STRING")
PURCHASE_TIMES = _schema("trans_id BIGINT, purchased_at TIMESTAMP")
POSITION_UPDATES = _schema("id BIGINT, x INT, y INT, moved_at TIMESTAMP, received_at TIMESTAMP")
ECOMMERCE = _schema(
    "row_id BIGINT, customer_id BIGINT, purchase_date TIMESTAMP, product_category STRING, "
    "product_price STRING, quantity STRING, total_purchase_amount STRING, "
    "payment_method STRING, customer_age STRING, returns STRING, customer_name STRING, "
    "age INT, gender STRING, churn STRING")
TEXT_LINES = _schema("file_name STRING, line_no INT, line STRING")
NUMERIC_ROWS = _schema(
    "row_no BIGINT, f1 STRING, f2 STRING, f3 STRING, f4 STRING, f5 STRING, f6 STRING, "
    "f7 STRING, label STRING, f8 STRING, f9 STRING")
NAME_POOL = _schema("pos INT, name STRING")
DESC_POOL = _schema("pos INT, description STRING")

# Result tables handed from one job to the next as headerless CSV.
T3 = _schema("id BIGINT, name STRING, age INT, total BIGINT, num_items BIGINT")
T3_STATED = _schema("id BIGINT, age INT, total BIGINT, num_items BIGINT")
T2 = _schema("num_items INT, min_total INT, max_total INT, median_total INT")
T4 = _schema(
    "c1_id BIGINT, c2_id BIGINT, age1 INT, age2 INT, total1 BIGINT, total2 BIGINT, "
    "items1 BIGINT, items2 BIGINT")

SCHEMAS = {
    "persons": PERSONS,
    "activations": ACTIVATIONS,
    "shoppers": SHOPPERS,
    "purchases": PURCHASES,
    "purchase_times": PURCHASE_TIMES,
    "position_updates": POSITION_UPDATES,
    "ecommerce": ECOMMERCE,
    "text_lines": TEXT_LINES,
    "numeric_rows": NUMERIC_ROWS,
    "name_pool": NAME_POOL,
    "desc_pool": DESC_POOL,
}
