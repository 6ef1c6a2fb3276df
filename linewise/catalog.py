"""All batch jobs by name, for the command line and for scheduling code."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linewise.plans import archive, folders, incremental, kin, lines, numbers, plants, search, text, weather

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "word_count": text.word_count,
    "word_count_strict_write": text.word_count_strict_write,
    "sorted_word_count": text.sorted_word_count,
    "word_count_per_file": text.word_count_per_file,
    "merged_word_counts": text.merged_word_counts,
    "line_tokens": text.line_tokens,
    "word_file_frequency": text.word_file_frequency,
    "top_words": text.top_words,
    "approx_distinct_words": text.approx_distinct_words,
    "adjacent_word_pairs": text.adjacent_word_pairs,
    "file_key_terms": text.file_key_terms,
    "text_search_index": search.text_search_index,
    "deduplicate_lines": lines.deduplicate_lines,
    "line_frequencies": lines.line_frequencies,
    "repeated_lines": lines.repeated_lines,
    "union_distinct_lines": lines.union_distinct_lines,
    "sorted_distinct_lines": lines.sorted_distinct_lines,
    "numbered_distinct_lines": lines.numbered_distinct_lines,
    "approx_distinct_lines": lines.approx_distinct_lines,
    "lines_round_trip": lines.lines_round_trip,
    "log_line_quarantine": lines.log_line_quarantine,
    "tag_activity_spells": lines.tag_activity_spells,
    "log_line_templates": lines.log_line_templates,
    "parsed_integers": numbers.parsed_integers,
    "number_line_quarantine": numbers.number_line_quarantine,
    "numbered_sort": numbers.numbered_sort,
    "numbered_sort_strict": numbers.numbered_sort_strict,
    "number_quantiles": numbers.number_quantiles,
    "parsed_kin_edges": kin.parsed_kin_edges,
    "kin_edge_quarantine": kin.kin_edge_quarantine,
    "kin_neighbors": kin.kin_neighbors,
    "grandparents": kin.grandparents,
    "grandparent_pair_counts": kin.grandparent_pair_counts,
    "grandchild_counts": kin.grandchild_counts,
    "great_grandparents": kin.great_grandparents,
    "all_ancestors": kin.all_ancestors,
    "family_groups": kin.family_groups,
    "kin_cycles": kin.kin_cycles,
    "kin_cycle_lines": kin.kin_cycle_lines,
    "related_couples": kin.related_couples,
    "plant_lines_without_headers": plants.plant_lines_without_headers,
    "routed_plant_records": plants.routed_plant_records,
    "address_per_id": plants.address_per_id,
    "factory_addresses": plants.factory_addresses,
    "factory_address_report": plants.factory_address_report,
    "factory_address_pairs": plants.factory_address_pairs,
    "plant_id_cogroup": plants.plant_id_cogroup,
    "factories_without_address": plants.factories_without_address,
    "conflicting_address_ids": plants.conflicting_address_ids,
    "factories_per_address": plants.factories_per_address,
    "address_history": plants.address_history,
    "factory_address_as_of": plants.factory_address_as_of,
    "similar_factory_names": plants.similar_factory_names,
    "typed_weather_readings": weather.typed_weather_readings,
    "weather_line_quarantine": weather.weather_line_quarantine,
    "valid_weather_readings": weather.valid_weather_readings,
    "yearly_max_temperature": weather.yearly_max_temperature,
    "yearly_max_temperature_strict": weather.yearly_max_temperature_strict,
    "station_max_temperature": weather.station_max_temperature,
    "yearly_max_records": weather.yearly_max_records,
    "yearly_reading_summary": weather.yearly_reading_summary,
    "approx_yearly_median_temperature": weather.approx_yearly_median_temperature,
    "late_weather_files": weather.late_weather_files,
    "station_monthly_anomalies": weather.station_monthly_anomalies,
    "global_yearly_anomalies": weather.global_yearly_anomalies,
    "station_record_highs": weather.station_record_highs,
    "station_rolling_maximum": weather.station_rolling_maximum,
    "missing_day_temperatures": weather.missing_day_temperatures,
    "text_folder_batch": folders.text_folder_batch,
    "word_count_upsert": incremental.word_count_upsert,
    "yearly_max_upsert": incremental.yearly_max_upsert,
    "distinct_lines_incremental": incremental.distinct_lines_incremental,
    "weather_archive_load": archive.weather_archive_load,
}


#: Jobs that also take any DataFrame of lines, such as a folder of text files.
LINE_JOBS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "word_count": text.count_words,
    "deduplicate_lines": lines.distinct_lines,
    "numbered_sort": numbers.number_values,
    "grandparents": kin.grandparent_paths,
    "factory_addresses": plants.factory_address_records,
    "yearly_max_temperature": weather.yearly_maxima_of_lines,
}
