"""Small edge-case input tables with frequent ties, duplicates and nulls.

All values, including the malformed ones, are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lodgehouse.entities import ENTITIES, LISTINGS, RESCUED_DATA, Entity
from tests.support import UTC_TIMESTAMP, at, make_raw_table

LOADS = [
    "2024-12-31 23:00",
    "2025-01-01 02:00",
    "2025-03-31 23:59:59.999999",
    "2025-04-01",
    "2025-06-30 23:59:59.999999",
    "2025-07-01",
    "2025-10-14",
    "2025-10-14 23:59",
    "2025-10-15",
    "2025-12-01",
    "2026-01-01",
]
CREATED = [
    "2024-05-01 10:00",
    "2025-04-01",
    "2025-07-01T00:00:00",
    "2025-11-20 08:30:00.123456",
]
AMOUNTS = ["199.99", "200", " 80 ", "1.5e2", "-5", "0", "640.25", "$90", "89,90", None]
VALUES = {
    "booking_date": [
        "2025-01-30",
        "2025-02-01",
        "2025-02-03",
        " 2025-12-31 ",
        "2025-02-30",
        None,
    ],
    "nights_booked": ["1", "2", "004", "30", "365", "366", "0", "-1", "3.0", None],
    "booking_amount": [*AMOUNTS, *(str(amount) for amount in range(101, 140))],
    "cleaning_fee": ["10", "20", "N/A", None],
    "service_fee": ["5", None],
    "booking_status": [
        "confirmed",
        "Confirmed ",
        "pending",
        "cancelled",
        " CANCELLED ",
        "",
        None,
    ],
    "property_type": ["Flat", "Villa", None],
    "room_type": ["Own room", "own room", None],
    "city": [
        "Weißach",
        " weissach ",
        "Oslo",
        "Oslo",
        "Oslo",
        "😀ville",
        "Ｚ",
        "",
        None,
    ],
    "country": ["Norland", "Norland", "NORLAND ", None],
    "accommodates": ["2", "4", "16+", None],
    "bedrooms": ["1", "2", "Studio"],
    "bathrooms": ["1", "1.5", None],
    "price_per_night": ["50", "99.99", "100", "200", "0", "-3", "$70", None],
    "host_name": [
        "Ann Lee",
        "Ann_Lee",
        "AnnXLee",
        "Ann  Lee",
        "Ann\tLee",
        "Ann\u00a0Lee",
        None,
    ],
    "host_since": ["2020-01-01", "14/03/2025", None],
    "is_superhost": ["True", " y ", "0", "maybe", None],
    "response_rate": ["96", "95", "80", "60", "85%", None],
    "created_at": [*CREATED, "2035-01-01 00:00", "0000-00-00 00:00:00", None],
    RESCUED_DATA: [
        *[None] * 8,
        '{"minimum_nights":" 3 ","_file_path":"a.csv"}',
        '{"minimum_nights":7,"Note":null}',
        '{"minimum_nights":"2.0","note":{"minimum_nights":"9"}}',
        '{"Minimum_Nights":"4","a.b":"c"}',
        '[{"minimum_nights":"5"}]',
        '{"minimum_nights":"6"} trailing',
        "not json",
    ],
}


def generate_raw_records(entity: Entity, rows: int, seed: int = 11) -> list[dict]:
    """Generate raw records. A third share a hot listing or host key, and many are near-duplicates."""
    rng = random.Random(f"{seed}{entity.name}")

    def sample_value(name: str) -> str | None:
        if name == "booking_id":
            return rng.choice(
                [f"b{rng.randrange(rows)}"] * 12 + ["hot", "HOT", " hot", None]
            )
        if name in ("listing_id", "host_id"):
            entity_id = rng.randrange(2, rows // 6 + 3)
            id_variants = [str(entity_id)] * 8 + [f"00{entity_id}", f" {entity_id} "]
            return rng.choice(
                [*id_variants, *["1"] * 7, "501", "90071992547409931", "7.0", None]
            )
        return rng.choice(VALUES[name])

    def sample_load_time() -> str:
        random_time = at("2025-01-02") + timedelta(hours=7 * rng.randrange(1200))
        return rng.choice([rng.choice(LOADS), f"{random_time:%Y-%m-%d %H:%M}"])

    field_names = [*entity.fields, RESCUED_DATA]
    records = []
    while len(records) < rows:
        record = {name: sample_value(name) for name in field_names}
        record |= {
            "day": sample_load_time(),
            "source_file": rng.choice(["a.csv", "b.csv", "B.csv"]),
        }
        changed_field = rng.choice(field_names[1:])
        near_duplicate = record | {changed_field: sample_value(changed_field)}
        redelivered = record | {"day": sample_load_time()}
        records += rng.choice(
            [
                [record],
                [record, record],
                [record, near_duplicate],
                [record, redelivered],
            ]
        )
    rng.shuffle(records)
    return records


def listing_changes(rows: int, seed: int = 11) -> pa.Table:
    """Generate a shuffled change feed with duplicates, tied timestamps, deletes and one hot key."""
    rng = random.Random(seed)
    arrow_types = {
        "bigint": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "timestamp": UTC_TIMESTAMP,
    }
    fields = [
        (name, arrow_types.get(dtype, pa.string()))
        for name, dtype in LISTINGS.fields.items()
    ]
    cdc_fields = [("change_seq", pa.int64()), ("op", pa.string())]
    schema = pa.schema(
        [
            *cdc_fields,
            *fields,
            ("updated_at", UTC_TIMESTAMP),
            ("published_at", UTC_TIMESTAMP),
        ]
    )
    changes = [
        {
            "change_seq": sequence,
            "op": rng.choice(["insert", "update", "update", "delete", "DELETE"]),
            "listing_id": rng.choice(
                [1, rng.randrange(rows // 5), rng.randrange(rows)]
            ),
            "host_id": rng.choice([1, 2, None]),
            "city": rng.choice(VALUES["city"]),
            "price_per_night": rng.choice([50.0, 120.5, None]),
            "updated_at": at(rng.choice(LOADS)),
            "published_at": at(rng.choice(LOADS)),
        }
        for sequence in rng.sample(range(-(10**12), 10**12), rows)
    ]
    return pa.Table.from_pylist(changes + changes[: rows // 10], schema)


def generate_landing_files(rows: int, seed: int = 11) -> pa.Table:
    """Generate file deliveries with duplicate names, tied timestamps and unusual or empty content."""
    rng = random.Random(seed)
    string_fields = [
        (name, pa.string()) for name in ("entity", "kind", "file_name", "content")
    ]
    schema = pa.schema(
        [("file_id", pa.int64()), *string_fields, ("delivered_at", UTC_TIMESTAMP)]
    )
    contents = ["", "id", "id\n1\n", "\ufeffid\r\n\r\n1\r\n2", "\ufeff\n \nid\n,\n\n"]
    deliveries = [
        {
            "file_id": file_id,
            "entity": rng.choice(list(ENTITIES)),
            "kind": rng.choice(["initial", "increment"]),
            "file_name": rng.choice(
                ["hot.csv", "a.csv.tmp", f"{rng.randrange(60)}.csv"]
            ),
            "content": rng.choice(contents),
            "delivered_at": at(rng.choice(LOADS)),
        }
        for file_id in range(rows)
    ]
    return pa.Table.from_pylist(deliveries, schema)


def write(folder: Path, rows: int) -> str:
    """Write all five input tables, with about ``rows`` rows each, and return the folder."""
    for name, entity in ENTITIES.items():
        pq.write_table(
            make_raw_table(entity, generate_raw_records(entity, rows)),
            folder / f"raw_{name}.parquet",
        )
    pq.write_table(listing_changes(rows), folder / "listing_changes.parquet")
    pq.write_table(generate_landing_files(rows), folder / "landing_files.parquet")
    return str(folder)
