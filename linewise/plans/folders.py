"""The classic jobs from text folder to text folder: results as lines, malformed lines kept apart."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.parsing import (
    PLANT_HEADER_MARKERS,
    delimited_fields,
    has_markers,
    is_integer_line,
    plant_address_route,
    plant_factory_route,
    weather_fields,
)
from linewise.operators.parsing import EDGE_FIELDS
from linewise.plans import kin, numbers, plants, weather
from linewise.session import fresh_folder
from linewise.sources.lines import read_directory, read_line_table, write_lines, write_tsv


@dataclass(frozen=True)
class FolderJob:
    """``run`` makes rows of lines, ``readable`` says which lines it can use, ``table`` holds such lines."""

    table: str
    run: Callable[[DataFrame], DataFrame]
    readable: Callable[[str], Column]


def _plant_line(line: str) -> Column:
    return has_markers(line, PLANT_HEADER_MARKERS) | plant_address_route(line).applies | plant_factory_route(line).applies


FOLDER_JOBS: dict[str, FolderJob] = {
    "numbered_sort": FolderJob("number_lines", numbers.number_values, is_integer_line),
    "grandparents": FolderJob("kin_edges", kin.grandparent_paths, lambda line: delimited_fields(line, EDGE_FIELDS).well_formed),
    "factory_addresses": FolderJob("plant_lines", plants.factory_address_records, _plant_line),
    "yearly_max_temperature": FolderJob("weather_lines", weather.yearly_maxima_of_lines, lambda line: weather_fields(line).well_formed),
}


def run_on_folder(spark: SparkSession, job: str, input_path: str, output_path: str, malformed_path: str) -> None:
    """Run ``job`` on every text file under ``input_path``.

    Result lines, fields joined by tabs, replace earlier output at ``output_path``; lines that
    the job can't use go to ``malformed_path`` unchanged, each after its file's path and a tab.
    """
    chosen = FOLDER_JOBS[job]
    lines = read_directory(spark, input_path, with_path=True)
    result = chosen.run(lines)
    write_tsv(lines.where(~chosen.readable("line")), malformed_path, ["path", "line"], "overwrite", [input_path])
    write_tsv(result, output_path, result.columns, "overwrite", [input_path])


def text_folder_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All four jobs, each from its table's lines as a folder of text files to its own result folder: ``job, line``."""
    root = fresh_folder(spark, "text-folders")
    results = []
    for name, job in FOLDER_JOBS.items():
        source, target = f"{root}/input/{job.table}", f"{root}/output/{name}"
        write_lines(read_line_table(spark, tables_dir, job.table).select("line"), source)
        run_on_folder(spark, name, source, target, f"{root}/malformed/{name}")
        results.append(read_directory(spark, target).select(F.lit(name).alias("job"), "line"))
    first, *others = results
    for more in others:
        first = first.union(more)
    return first


# ------------------------------------------------------------ reference SQL

TEXT_FOLDER_BATCH_SQL = f"""
SELECT 'numbered_sort' AS job, position || chr(9) || value AS line FROM ({numbers.NUMBERED_SORT_SQL})
UNION ALL SELECT 'grandparents', grandchild || chr(9) || grandparent FROM ({kin.GRANDPARENTS_SQL})
UNION ALL SELECT 'factory_addresses', id || chr(9) || factoryname || chr(9) || addressname FROM ({plants.FACTORY_ADDRESSES_SQL})
UNION ALL SELECT 'yearly_max_temperature', year || chr(9) || max_temperature FROM ({weather.YEARLY_MAX_TEMPERATURE_SQL})
"""
