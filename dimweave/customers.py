"""Column definitions and change specs for the customer and address feeds."""

from __future__ import annotations

from pyspark.sql.types import LongType, StringType, StructField, StructType

from dimweave.feeds import Feed
from dimweave.operators.events import ChangeSpec

# Customer feed columns in schema order: the key, five attributes and the CDC metadata.
KEY = "customer_id"
ATTRIBUTES = ("first_name", "last_name", "email", "city", "state")
OPERATION = "operation"
SEQUENCE_NUM = "sequence_num"

BUSINESS_COLUMNS = (KEY, *ATTRIBUTES)
FEED_COLUMNS = (*BUSINESS_COLUMNS, OPERATION, SEQUENCE_NUM)
DELIVERY_COLUMNS = ("file_id", "arrived_at")

FEED_SCHEMA = StructType(
    [StructField(name, StringType()) for name in (*BUSINESS_COLUMNS, OPERATION)]
    + [StructField(SEQUENCE_NUM, LongType())]
)

CUSTOMER_CHANGES = ChangeSpec(
    keys=KEY,
    sequence_by=SEQUENCE_NUM,
    delete_when=f"{OPERATION} = 'DELETE'",
    exclude=(OPERATION, SEQUENCE_NUM, *DELIVERY_COLUMNS),
)

CUSTOMER_FEED = Feed.of("customer", CUSTOMER_CHANGES, FEED_SCHEMA)

ADDRESS_KEY = (KEY, "address_kind")

# Expressions that flatten an address event's nested fields, in tie-break order.
FLAT_ADDRESS = {
    "street": "address.street",
    "city": "address.city",
    "state": "address.state",
    "delivery_fee": "delivery_fee",
    "notes_text": "array_join(notes, ',')",
}


def build_address_change_spec(*sequence_by: str) -> ChangeSpec:
    """Build the address change spec, sequenced by ``changed_at``, ``sequence_num`` or both.

    Ties prefer the higher ``sequence_num``, then a delete, then the address that sorts last.
    """
    return ChangeSpec(
        keys=ADDRESS_KEY,
        sequence_by=sequence_by,
        delete_when="is_deleted",
        exclude=("is_deleted", "changed_at", SEQUENCE_NUM),
        tie_break=(SEQUENCE_NUM, "is_deleted IS TRUE", *FLAT_ADDRESS.values()),
    )
