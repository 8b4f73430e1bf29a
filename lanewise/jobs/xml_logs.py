"""Convert simulator XML logs into flat motion and emission tables.

A log's root element has one `<timestep time="...">` per second, each with one `<vehicle .../>` per reading. Spark's
XML source reads each document in a single task, so logs are instead read as text split on timestep tags.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise import schemas
from lanewise.sinks.tables import replace_table
from lanewise.sources.tables import conform_to_schema, repartition_if_small

# Attribute names containing uppercase letters. All others match the column name without the `vehicle_` prefix.
CANONICAL_ATTRIBUTE_NAMES = {
    name.lower(): name for name in ("posLat", "CO", "CO2", "HC", "NOx", "PMx")
}

ATTRIBUTES_PATTERN = r"""(?:"[^"]*+"|'[^']*+'|[^>/])*+"""
STRICT_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}


def attribute_name(column: str) -> str:
    """Return the `<vehicle>` attribute name for a column."""
    name = column.removeprefix("vehicle_")
    return CANONICAL_ATTRIBUTE_NAMES.get(name, name)


def read_xml_log(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a UTF-8 XML log, or a directory of logs, into one row per vehicle element.

    Missing attributes are null. A timestep with no vehicles produces one row with only the time set.
    """
    # Drop the preamble before the first timestep: unlike timestep records, it does not start with an attribute.
    steps = spark.read.text(path, lineSep="<timestep").filter(
        F.col("value").rlike(r"^\s++[\w:.-]++\s*+=")
    )
    step_tag = F.concat(
        F.lit("<timestep"),
        F.regexp_extract("value", f"^{ATTRIBUTES_PATTERN}", 0),
        F.lit("/>"),
    )
    vehicle_tags = F.regexp_extract_all(
        "value", F.lit(rf"<vehicle(?=[\s/>]){ATTRIBUTES_PATTERN}"), 0
    )
    parsed_steps = repartition_if_small(steps, path).withColumn(
        "step", F.from_xml(step_tag, "_time string", STRICT_XML_OPTIONS)
    )
    tags = parsed_steps.select(
        F.col("step._time").alias("timestep_time"),
        F.explode_outer(vehicle_tags).alias("tag"),
    )

    columns = [name for name in schema.names if name != "timestep_time"]
    xml_schema = ", ".join(f"_{attribute_name(name)} string" for name in columns)
    # Wrap `from_xml` in a generator so each element is parsed once rather than once per column.
    vehicle = F.inline_outer(
        F.array(
            F.from_xml(F.concat("tag", F.lit("/>")), xml_schema, STRICT_XML_OPTIONS)
        )
    )
    return conform_to_schema(
        tags.select("timestep_time", vehicle).toDF("timestep_time", *columns), schema
    )


def convert_logs(
    spark: SparkSession, motion_path: str, emission_path: str, folder: str
) -> DataFrame:
    """Convert a run's two XML logs into the tables `<folder>/motion` and `<folder>/emission`.

    Return the union of both tables, with `log_name` identifying each row's source.
    """

    def convert(name: str, path: str, schema: StructType) -> DataFrame:
        table = replace_table(read_xml_log(spark, path, schema), f"{folder}/{name}")
        return table.select(F.lit(name).alias("log_name"), "*")

    motion = convert("motion", motion_path, schemas.MOTION)
    return motion.unionByName(
        convert("emission", emission_path, schemas.EMISSION), allowMissingColumns=True
    )
