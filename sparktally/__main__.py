"""Command line: ``python -m sparktally <job> <args...>`` runs one batch job on a Spark session.

Jobs and their arguments:
    word-count             <doc_lines table, or text files> <output folder> [parquet|text]
    word-count-counters    <doc_lines table, or text files> <output folder> [parquet|text]
    word-count-sorted      <doc_lines table> <output folder>
    sort-word-count        <word<TAB>count text> <output folder> <quarantine folder>
    merge-tallies          <tally_lines table> <output folder> <quarantine folder>
    enrich-by-lookup       <employees text> <output folder> <quarantine folder> [<departments text>]
    enrich-deduplicated    <employees text> <departments text> <output folder> <quarantine folder>
    enrich-by-merge        <employees text> <departments text> <output folder>
    validate-employees     <employees table> <departments table> <output folder>
    parse-movies           <movie_lines table> <output folder>
    average-rating         <movie_lines table> <ratings table> <output table>
    top-rated              <movie_lines table> <ratings table> <staging folder> <output folder>
    top-rated-csv          <movies CSV> <ratings CSV> <staging folder> <output folder>
    export-averages        <movie_lines table> <ratings table> <output folder>
    validate-ratings       <ratings table> <movie_lines table> <output folder>
    rating-model           <ratings table> <output table>
    rating-features        <ratings table> <output table>
    recommendation-test    <ratings table> <movie_lines table> <output table>
    department-history     <employees text> <output folder> <quarantine folder>
    ingest-text            <folder of text files> <table folder>

Output folders must not exist yet, except the staging folder of top-rated,
which is reused when a previous run completed it.
"""

from __future__ import annotations

import json
import sys

from pyspark.sql import SparkSession

from .plans import employees, features, histories, movies, recommend, text
from .sources import text_files

JOBS = {
    "word-count": text.run_word_count,
    "word-count-counters": text.run_word_count_with_counters,
    "word-count-sorted": text.run_word_count_sorted,
    "sort-word-count": text.run_sort_word_count,
    "merge-tallies": text.run_merge_tally_files,
    "enrich-by-lookup": employees.run_enrich_by_lookup,
    "enrich-deduplicated": employees.run_enrich_deduplicated,
    "enrich-by-merge": employees.run_enrich_by_merge,
    "validate-employees": employees.run_validate_employees,
    "parse-movies": movies.run_parse_movies,
    "average-rating": movies.run_average_rating_per_movie,
    "top-rated": movies.run_top_rated,
    "top-rated-csv": movies.run_top_rated_from_csv,
    "export-averages": movies.run_export_movie_averages,
    "validate-ratings": movies.run_validate_ratings,
    "rating-model": recommend.run_rating_prediction,
    "rating-features": features.run_rating_features,
    "recommendation-test": recommend.run_recommendation_backtest,
    "department-history": histories.run_department_history,
    "ingest-text": text_files.ingest_text_files,
}


def main(argv: list[str]) -> int:
    if len(argv) < 2 or argv[1] not in JOBS:
        print(__doc__)
        return 2
    spark = SparkSession.builder.appName(f"sparktally {argv[1]}").getOrCreate()
    result = JOBS[argv[1]](spark, *argv[2:])
    if isinstance(result, dict):
        print(json.dumps(result))
    elif result is not None and hasattr(result, "show"):
        result.show(truncate=False)
    spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv))
