"""Small line tables written to a temporary folder, as the jobs read them."""

from __future__ import annotations

import datetime


def line_rows(lines, path="f.txt"):
    rows, offset = [], 0
    for line in lines:
        rows.append((path, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return rows


def write_table(spark, folder, name, lines_by_path, received=None):
    """Write ``{name}.parquet`` from {path: [lines]}; stream tables get ``received_at``."""
    rows = []
    for path, lines in lines_by_path.items():
        for row in line_rows(lines, path):
            if received is None:
                rows.append(row)
            else:
                rows.append(row + (received.get(path),))
    schema = "path string, byte_offset bigint, line string"
    if received is not None:
        schema += ", received_at timestamp_ntz"
    spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder


def weather_line(year, temperature, quality, station="0123456789A", stamp="01010000"):
    """A 93-character fixed-width weather record; unread positions are zeros."""
    head = "0000" + station + str(year) + stamp
    line = head + "0" * (87 - len(head)) + temperature + quality
    assert len(line) == 93
    return line


def ts(day):
    return datetime.datetime(2024, 1, day, 12, 0, 0)
