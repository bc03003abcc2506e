"""Small data folders built by the tests themselves.

All values are made up for the tests.  A folder holds the four tables the
jobs read: screen_files, file_lines, refresh_ledger and search_log.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pandas as pd

UTC = dt.timezone.utc

# The golden matrix: 4 models x 8 gene columns, two headers without an id.
MATRIX = [
    ",RPL15 (101),SNRPD3 (102),A1BG (1),TP53 (103),C1orf9 (104),NOID,ODD (Unknown),EMPTY (105)",
    "ACH-000001,-2.5,-2.0,0.125,0.5,-0.25,0.0,0.25,",
    "ACH-000002,-2.0,-1.0,-0.125,,-0.5,0.25,0.25,",
    "ACH-000003,-1.5,-1.5,0.0,1.0,-0.75,0.5,0.25,",
    "ACH-000004,-2.0,-0.5,,0.0,-0.5,0.25,0.25,",
]

# Its model sheet; ACH-000004 is missing and ACH-000099 was never screened.
MODELS = [
    "ModelID,CellLineName,StrippedCellLineName,Age,Sex,OncotreeLineage,OncotreePrimaryDisease,OncotreeSubtype,"
    "PrimaryOrMetastasis,SourceNote",
    'ACH-000001,A,A,60,Male,Lung,Lung Cancer,"Adenocarcinoma, NOS",Primary,',
    "ACH-000002,B,B,41,Female,Skin,Melanoma,,Metastatic,",
    "ACH-000003,C,C,,Male,Lung,Lung Cancer,Small Cell,Primary,",
    "ACH-000099,D,D,17,Female,Bone,Sarcoma,Ewing,Primary,",
]


def ts(day: int, micros: int = 0) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(days=day, microseconds=micros)


def listing_row(file_id, path, kind, lines, mtime, listed, release=None):
    length = sum(len(x.encode()) + 1 for x in lines)
    return dict(file_id=file_id, path=path, kind=kind, release=release,
                modification_time=mtime, length=length, listed_at=listed)


def write_folder(files: list[tuple[dict, list[str]]], ledger=(), searches=(), root: str | None = None) -> str:
    """Write a data folder; ``files`` pairs a listing row with the file's lines."""
    root = root or tempfile.mkdtemp(prefix="screenframe-data-")
    listing = pd.DataFrame([f for f, _ in files])
    listing["modification_time"] = pd.to_datetime(listing["modification_time"], utc=True)
    listing["listed_at"] = pd.to_datetime(listing["listed_at"], utc=True)
    listing["length"] = listing["length"].astype("int64")
    listing["file_id"] = listing["file_id"].astype("int64")
    listing.to_parquet(os.path.join(root, "screen_files.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    seen = set()
    rows = []
    for f, lines in files:
        if f["file_id"] in seen:
            continue
        seen.add(f["file_id"])
        rows += [dict(file_id=f["file_id"], line_no=i, line=x) for i, x in enumerate(lines)]
    lines_df = pd.DataFrame(rows, columns=["file_id", "line_no", "line"])
    lines_df["file_id"] = lines_df["file_id"].astype("int64")
    lines_df["line_no"] = lines_df["line_no"].astype("int32")
    lines_df["line"] = lines_df["line"].astype("string")
    lines_df.to_parquet(os.path.join(root, "file_lines.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    led = pd.DataFrame(list(ledger), columns=["path", "modification_time", "length", "recorded_at"])
    led["modification_time"] = pd.to_datetime(led["modification_time"], utc=True)
    led["recorded_at"] = pd.to_datetime(led["recorded_at"], utc=True)
    led["length"] = led["length"].astype("Int64")
    led["path"] = led["path"].astype("string")
    led.to_parquet(os.path.join(root, "refresh_ledger.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    log = pd.DataFrame(list(searches), columns=["query_id", "term", "asked_at"])
    log["query_id"] = log["query_id"].astype("int64")
    log["term"] = log["term"].astype("string")
    log["asked_at"] = pd.to_datetime(log["asked_at"], utc=True)
    log.to_parquet(os.path.join(root, "search_log.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
    return root


def golden_folder(searches=(), ledger=(), extra_sheet_rows=()) -> str:
    models = MODELS + list(extra_sheet_rows)
    return write_folder(
        [
            (listing_row(1, "site000/screens/golden.csv", "gene_effect", MATRIX, ts(1), ts(2)), MATRIX),
            (listing_row(2, "site000/models/Model.csv", "model_sheet", models, ts(1), ts(2)), models),
        ],
        ledger=ledger,
        searches=searches,
    )
