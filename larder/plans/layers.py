"""Bronze and silver loads, and the hashed merge sources built from them.

Bronze keeps each delivered row as one variant with its file name and the
load time.  Silver reads bronze and applies each entity's cleaning rules:
one silver row per bronze row, nothing filtered or deduplicated.  Both are
plain projections: a file scan, a project and a write, with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.clean import TypedFields, VariantFields, clean_columns
from larder.functions.hashing import hash_diff, number_text
from larder.schemas import ARRIVAL_COLUMN, ENTITIES, FILE_COLUMN, Entity
from larder.sources.bronze import land, load_timestamp
from larder.sources.stage import Stage


def bronze(stage: Stage, entity: str | Entity, run_ts=None) -> DataFrame:
    """Bronze rows of an entity: every delivered row of every file group."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    return land(stage.groups(spec), run_ts)


def silver(bronze_rows: DataFrame, entity: str | Entity, run_ts=None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of an entity from its bronze rows, one per bronze row."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    # Each field's text is extracted from the variant once, in its own
    # projection; the rules then read the extracted column.
    names = spec.field_names
    extracted = bronze_rows.select(
        "raw", *[c for c in keep], *[VariantFields("raw").text(n).alias(f"_text_{i}") for i, n in enumerate(names)]
    )
    fields = VariantFields("raw", {n: F.col(f"_text_{i}") for i, n in enumerate(names)})
    return extracted.select(
        *clean_columns(fields, spec),
        load_timestamp(run_ts).alias("created_at"),
        *[F.col(c) for c in keep],
    )


def cleaned(rows: DataFrame, entity: Entity) -> DataFrame:
    """Cleaned rows of one exporter with their file and arrival time."""
    return rows.select(*clean_columns(TypedFields(rows), entity), F.col(FILE_COLUMN), F.col(ARRIVAL_COLUMN))


def cleaned_deliveries(stage: Stage, entity: str | Entity) -> DataFrame:
    """Cleaned rows of an entity straight from the stage, keeping each row's
    file and arrival time.  Same values as silver, without the variant round
    trip; file groups with clashing types are cleaned one by one."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    parts = [cleaned(group, spec) for group in stage.groups(spec)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def with_hash(rows: DataFrame, entity: Entity) -> DataFrame:
    """Add ``hash_diff`` over the entity's tracked attributes, in order."""
    cols = []
    for name in entity.tracked:
        c = F.col(name)
        if entity.rule(name) == "double":
            c = number_text(c)
        cols.append(c)
    return rows.withColumn("hash_diff", hash_diff(cols))


def hashed_deliveries(stage: Stage, entity: str | Entity) -> DataFrame:
    """Cleaned, hashed delivered rows with file and arrival time."""
    spec = ENTITIES[entity] if isinstance(entity, str) else entity
    return with_hash(cleaned_deliveries(stage, spec), spec)


MERGE_SOURCE_ORDER = (ARRIVAL_COLUMN, FILE_COLUMN, "hash_diff")
