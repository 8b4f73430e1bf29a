"""Message serialization: one flat JSON object per reading, with all values encoded as strings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanewise.schemas import READING_COLUMNS

# Columns whose JSON field names contain uppercase letters. Field names are case-sensitive.
WIRE_NAMES = {
    "vehicle_co": "vehicle_CO",
    "vehicle_co2": "vehicle_CO2",
    "vehicle_hc": "vehicle_HC",
    "vehicle_pmx": "vehicle_PMx",
}

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
SENTINEL_FIELD = "payload_seal"


def wire_name(column: str) -> str:
    """Return the JSON field name used for a column in messages."""
    return WIRE_NAMES.get(column, column)


def encode_payload() -> Column:
    """Serialize a reading's twelve columns, in order, as a JSON object with string or null values."""
    fields = [
        F.col(name).cast("string").alias(wire_name(name)) for name in READING_COLUMNS
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


def parse_payload(payload: Column, columns: Sequence[str] = READING_COLUMNS) -> Column:
    """Parse `columns` into a struct of strings. Return null unless the payload is exactly one valid JSON object.

    `from_json` stops after the first value and ignores trailing content, so the payload is wrapped in an array
    and followed by a sentinel. The sentinel holds the payload's hash, which the payload can't forge. Finding it
    as the second element confirms that the payload contained exactly one value.
    """
    wire_schema = ", ".join(
        f"{name}: string" for name in [*map(wire_name, columns), SENTINEL_FIELD]
    )
    table_schema = ", ".join(f"{name}: string" for name in columns)
    payload_hash = F.xxhash64(payload).cast("string")
    wrapped_json = F.concat(
        F.lit("["),
        payload,
        F.lit(f',{{"{SENTINEL_FIELD}":"'),
        payload_hash,
        F.lit('"}]'),
    )
    values = F.from_json(wrapped_json, f"array<struct<{wire_schema}>>", STRICT_JSON)

    def extract_if_valid(parsed: Column) -> Column:
        return F.when(
            F.get(parsed, 1)[SENTINEL_FIELD] == payload_hash,
            F.get(parsed, 0).dropFields(SENTINEL_FIELD),
        )

    # Use `transform` to access both elements without referencing `values` twice, which would parse the JSON twice.
    return F.transform(F.array(values), extract_if_valid)[0].cast(
        f"struct<{table_schema}>"
    )
