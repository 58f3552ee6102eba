"""Apply a change data capture (CDC) feed of inserts, updates and deletes in source order.

Ordering by ``change_seq`` rather than by arrival avoids a limitation of the ingestion cursor:
a late-arriving old version cannot overwrite a newer one. Deletes are stored as tombstones,
hidden from readers, so they also take precedence over older changes that have yet to arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from lodgehouse.entities import Entity
from lodgehouse.sources.warehouse import GOLD, SILVER, Warehouse
from lodgehouse.streaming.flows import scd2_flow, scd1_flow


def apply_to_current(
    warehouse: Warehouse, entity: Entity, feed: DataFrame
) -> DataFrame:
    """Apply new changes and return the latest version of each record, excluding deleted records."""
    table = warehouse.table(
        f"{entity.name}_feed_current", SILVER, [entity.key], bucketed=True
    )
    changes = feed.select(*entity.typed_fields, "updated_at", "change_seq", "op")
    scd1_flow(changes, table, ["change_seq"])
    return table.read().filter("op != 'delete'").drop("op")


def apply_to_history(
    warehouse: Warehouse, entity: Entity, feed: DataFrame
) -> DataFrame:
    """Apply new changes in source order and return one version per insert or update.

    A version is valid until the record's next change, whose sequence number is ``end_seq``.
    ``deleted`` is true if that next change was a delete.
    """
    table = warehouse.table(
        f"{entity.name}_feed_history", GOLD, [entity.key, "change_seq"]
    )
    changes = feed.selectExpr(
        *entity.typed_fields, "change_seq", "op", "updated_at AS valid_from"
    )
    end_columns = {"end_seq": "change_seq", "valid_to": "valid_from", "end_op": "op"}
    scd2_flow(changes, table, end_columns)
    versions = table.read().filter("op != 'delete'")
    return versions.selectExpr(
        "* EXCEPT (op, end_op)", "end_op <=> 'delete' AS deleted"
    )
