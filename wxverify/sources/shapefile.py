"""Province boundary shapefiles to the vertex table.

Files are read with Spark's ``binaryFile`` source, geometry (``.shp``) and
attribute (``.dbf``) files are paired by their path stem, and each pair is
decoded in one ``applyInPandas`` group into vertex rows: one polygon record
per province, rings numbered from 0 within the record and vertices from 0
within the ring, with a closing vertex equal to the first dropped.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wxverify.schemas import REGIONS

POLYGON_TYPES = {5, 15, 25}
ATTRIBUTES = ["region_id", "admin", "name", "name_en"]


def read_dbf(data: bytes, encoding: str = "utf-8") -> list[dict]:
    """Records of a dBase table; blank fields are NULL, numbers are parsed."""
    n_records, header_len, record_len = struct.unpack("<IHH", data[4:12])
    fields = []
    pos = 32
    while data[pos] != 0x0D:
        name = data[pos:pos + 11].split(b"\x00")[0].decode("ascii").lower()
        ftype = chr(data[pos + 11])
        length = data[pos + 16]
        fields.append((name, ftype, length))
        pos += 32
    out = []
    for i in range(n_records):
        start = header_len + i * record_len
        rec = data[start:start + record_len]
        if rec[:1] == b"*":
            continue
        offset = 1
        row = {}
        for name, ftype, length in fields:
            raw = rec[offset:offset + length]
            offset += length
            text = raw.decode(encoding).rstrip(" ")
            if text.strip() == "":
                row[name] = None
            elif ftype in "NF":
                value = float(text)
                row[name] = int(value) if value.is_integer() and ftype == "N" else value
            else:
                row[name] = text
        out.append(row)
    return out


def read_shp_polygons(data: bytes) -> list[list[np.ndarray]]:
    """Per record, its rings as (n, 2) arrays of (x, y)."""
    records = []
    pos = 100
    while pos + 8 <= len(data):
        _, content_words = struct.unpack(">ii", data[pos:pos + 8])
        content = data[pos + 8:pos + 8 + 2 * content_words]
        pos += 8 + 2 * content_words
        shape_type = struct.unpack("<i", content[:4])[0]
        if shape_type == 0:
            records.append([])
            continue
        if shape_type not in POLYGON_TYPES:
            raise ValueError(f"unsupported shape type {shape_type}")
        n_parts, n_points = struct.unpack("<ii", content[36:44])
        parts = list(struct.unpack(f"<{n_parts}i", content[44:44 + 4 * n_parts]))
        start = 44 + 4 * n_parts
        points = np.frombuffer(content[start:start + 16 * n_points], dtype="<f8").reshape(n_points, 2)
        bounds = parts + [n_points]
        records.append([points[bounds[k]:bounds[k + 1]] for k in range(n_parts)])
    return records


def _decode_pair(pdf: pd.DataFrame) -> pd.DataFrame:
    by_ext = {ext: bytes(content) for ext, content in zip(pdf["ext"], pdf["content"])}
    if "shp" not in by_ext or "dbf" not in by_ext:
        raise ValueError(f"shapefile {pdf['stem'].iloc[0]} lacks its geometry or attribute file")
    attrs = read_dbf(by_ext["dbf"])
    shapes = read_shp_polygons(by_ext["shp"])
    if len(attrs) != len(shapes):
        raise ValueError(f"shapefile {pdf['stem'].iloc[0]}: {len(shapes)} shapes but {len(attrs)} attribute rows")
    rows = []
    for rec, rings in zip(attrs, shapes):
        for ring_no, ring in enumerate(rings):
            if len(ring) > 1 and ring[0][0] == ring[-1][0] and ring[0][1] == ring[-1][1]:
                ring = ring[:-1]
            for seq, (x, y) in enumerate(ring):
                rows.append((rec.get("region_id"), rec.get("admin"), rec.get("name"), rec.get("name_en"),
                             ring_no, seq, float(x), float(y)))
    return pd.DataFrame(rows, columns=[f.name for f in REGIONS.fields]).astype(
        {"ring": "int32", "seq": "int32"})


def scan_region_polygons(spark: SparkSession, path: str) -> DataFrame:
    """Decode every ``.shp``/``.dbf`` pair under ``path`` into the vertex table."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select(F.regexp_extract("path", r"^(.*)\.([A-Za-z]+)$", 1).alias("stem"),
                     F.lower(F.regexp_extract("path", r"\.([A-Za-z]+)$", 1)).alias("ext"), "content")
             .where(F.col("ext").isin("shp", "dbf")))
    return files.groupBy("stem").applyInPandas(_decode_pair, REGIONS)


def save_vertex_table(df: DataFrame, path: str) -> None:
    """Persist the decoded vertex table as Parquet."""
    df.write.mode("overwrite").parquet(path)
