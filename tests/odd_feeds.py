"""Synthetic edge-case messages for the captured feeds. Some are intentionally malformed."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.comparing import FEEDS

NOON = datetime(2025, 3, 2, 12, tzinfo=UTC)
NOON_MS = int(NOON.timestamp() * 1000)

EDGE_CASE_FIELDS = (
    '"status": 7, "coupon_code": ["K"], "campaign_id": "12", "request_ref": {}',
    '"status": null, "coupon_code": "", "campaign_id": 1.5, "phone_number": "000"',
    '"status": "issued", "phone_number": 1.25e3, "createdAt": {"$date": -1}, "updatedAt": 5',
    '"phone_number": "99999999999999999999", "createdAt": {"$date": 1.5}, "quantity": "0042", "opt_in": "True"',
    '"quantity": 3000000000, "opt_in": 1, "device": [], "metadata": {"receivedAt": "2025-02-30T10:00:00Z"}',
    '"metadata": {"receivedAt": "2025-03-01T10:00:00.123456-03:30", "metadata": {"entry": [{}, {"changes": []}]}}',
    '"metadata": {"receivedAt": "2025-03-01T10:00"}, "a/b~c": {"": [[], {}, [null]]}, "Status": "\\u00e9\\n\\"x\\""',
    '"coupon_code": "LOOP1", "replaces": "LOOP2"',
    '"coupon_code": "LOOP2", "replaces": "LOOP1"',
    '"coupon_code": "INTO-LOOP", "replaces": "LOOP1"',
)
INVALID_DOCUMENTS = (
    "null",
    "12",
    '"text"',
    "{}",
    '{"_id": {"$oid": 5}}',
    '{"_id": {"$oid": "f0"}} junk',
    "{'_id': 1}",
)
EDGE_CASE_DOCUMENTS = (
    *(
        f'{{"_id": {{"$oid": "odd{n}"}}, {fields}}}'
        for n, fields in enumerate(EDGE_CASE_FIELDS)
    ),
    *INVALID_DOCUMENTS,
)


def _add_arrival_metadata(messages: list[dict]) -> list[dict]:
    return [
        {"seq": seq, "arrived_at": NOON + timedelta(seconds=seq), **m}
        for seq, m in zip(count(1), messages)
    ]


def _build_envelopes() -> list[dict]:
    return [
        {
            "msg_key": json.dumps({"$oid": f"odd{n}"}),
            "after": document,
            "source": {"ts_ms": None if n % 5 == 4 else NOON_MS, "ord": n},
            "op": ("c", "u", None)[n % 3],
            "ts_ms": NOON_MS + n,
        }
        for n, document in enumerate(EDGE_CASE_DOCUMENTS)
    ]


def _build_edge_case_rows() -> dict[str, list[dict]]:
    redemption = {"_id": "odd", "coupon_code": "LOOP1", "status": "redeemed"}
    campaign = {"campaign_key": -1, "source": {"ts_ms": None}, "op": None}
    raw = [
        {"msg_key": envelope.pop("msg_key"), "msg_value": json.dumps(envelope)}
        for envelope in _build_envelopes()
    ]
    return {
        "release_changes": _add_arrival_metadata(_build_envelopes()),
        "request_changes": _add_arrival_metadata(_build_envelopes()),
        "release_stored": [
            {
                "oid": f"odd{n}",
                "ts_date": date(2025, 3, 2),
                "ts": NOON_MS + 3,
                "op": None,
                "values": document,
            }
            for n, document in enumerate(EDGE_CASE_DOCUMENTS)
        ],
        "redeem_messages": _add_arrival_metadata(
            raw
            + [
                {"msg_key": '"odd"', "msg_value": text}
                for text in (*INVALID_DOCUMENTS, '{"payload": 1, "source": []}')
            ]
        ),
        "redeem_rows": _add_arrival_metadata(
            [{}, redemption, redemption | {"_id": " ", "outlet": "", "amount": -5}]
        ),
        "redeem_frames": _add_arrival_metadata(
            [
                {"msg_value": frame}
                for frame in (b"", b"\x00", b"\x00\xff\xff\xff\xff\x00")
            ]
        ),
        "campaign_changes": _add_arrival_metadata(
            [campaign, campaign | {"after": {"campaign_id": -1, "created_on": -1}}]
        ),
    }


def write_edge_case_feeds(source_dir: Path, target_dir: Path) -> str:
    """Copy the feeds to `target_dir` and append the edge-case rows, duplicated in all feeds but `release_stored`."""
    rows_by_feed = _build_edge_case_rows()
    for feed in FEEDS:
        table = pq.read_table(source_dir / f"{feed}.parquet")
        rows = rows_by_feed.get(feed, []) * (1 if feed == "release_stored" else 2)
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)]),
            target_dir / f"{feed}.parquet",
        )
    return str(target_dir)
