"""Command line: run one batch job over a folder of tables and save its result.

    spark-submit -m millrace traffic_ranking /data/tables /data/out/ranking
    python -m millrace --list

The result DataFrame is written as Parquet to the output folder (refusing an
existing folder unless ``--replace``).  Jobs that also write their own
outputs (province folders, rankings, platform folders) put those under
``spark.checkpoint.dir`` unless given an ``--work`` folder.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from millrace.plans import applogs, baskets, cells, friends, numbers, orders, traffic, weblogs, words
from millrace.runtime import build_session

# Batch jobs runnable from the command line, by name.
JOBS = {
    "flow_records_parsed": traffic.flow_records_parsed,
    "flow_record_rejects": traffic.flow_record_rejects,
    "traffic_totals_by_province": traffic.traffic_totals_by_province,
    "traffic_ranking": traffic.traffic_ranking,
    "traffic_hourly_by_province": traffic.traffic_hourly_by_province,
    "flow_late_arrivals": traffic.flow_late_arrivals,
    "traffic_top_phones_by_province": traffic.traffic_top_phones_by_province,
    "traffic_allowance_alerts": traffic.traffic_allowance_alerts,
    "traffic_weekly_reach": traffic.traffic_weekly_reach,
    "web_log_visits": weblogs.web_log_visits,
    "web_click_paths": weblogs.web_click_paths,
    "word_count": words.word_count,
    "word_count_ignore_case": words.word_count_ignore_case,
    "map_aggregate": words.map_aggregate,
    "word_top_k": words.word_top_k,
    "word_file_index": words.word_file_index,
    "phrase_search": words.phrase_search,
    "order_top_n": orders.order_top_n,
    "order_top_n_clustered": orders.order_top_n_clustered,
    "order_product_join": orders.order_product_join,
    "order_product_lookup": orders.order_product_lookup,
    "order_category_sales": orders.order_category_sales,
    "basket_rules": baskets.basket_rules,
    "friend_edges": friends.friend_edges,
    "friend_pairs": friends.friend_pairs,
    "common_friends": friends.common_friends,
    "friend_suggestions": friends.friend_suggestions,
    "friend_influence": friends.friend_influence,
    "friend_circles": friends.friend_circles,
    "app_log_clean": applogs.app_log_clean,
    "app_daily_active_users": applogs.app_daily_active_users,
    "app_user_retention": applogs.app_user_retention,
    "app_version_history": applogs.app_version_history,
    "number_running_total": numbers.number_running_total,
    "cell_scan_latest": cells.cell_scan_latest,
    "cell_keep_versions": cells.cell_keep_versions,
    "cell_changes_between": cells.cell_changes_between,
    "cell_bulk_load": cells.cell_bulk_load,
    "cell_put_merge": cells.cell_put_merge,
    "member_table_upkeep": cells.member_table_upkeep,
    "member_values_at_load": cells.member_values_at_load,
    "cell_rows": cells.cell_rows,
    "cell_delete_rows": cells.cell_delete_rows,
    "cell_delete_latest": cells.cell_delete_latest,
    "cell_get": cells.cell_get,
    "cell_range_scan": cells.cell_range_scan,
    "cell_latest_column": cells.cell_latest_column,
    "cell_filter_row": cells.cell_filter_row,
    "cell_filter_family": cells.cell_filter_family,
    "cell_filter_qualifier": cells.cell_filter_qualifier,
    "cell_filter_value": cells.cell_filter_value,
    "cell_filter_column_value": cells.cell_filter_column_value,
    "cell_filter_column_value_exclude": cells.cell_filter_column_value_exclude,
    "cell_filter_row_prefix": cells.cell_filter_row_prefix,
    "cell_filter_column_prefix": cells.cell_filter_column_prefix,
    "cell_page": cells.cell_page,
    "cell_value_counts": cells.cell_value_counts,
    "cell_table_lifecycle": cells.cell_table_lifecycle,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="millrace", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("tables_dir", nargs="?", help="folder holding <table>.parquet files")
    parser.add_argument("out_dir", nargs="?", help="where the result is written as Parquet")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--replace", action="store_true", help="replace an existing output folder")
    parser.add_argument("--work", help="folder for the job's own outputs, if it writes any")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        for name, fn in sorted(JOBS.items()):
            print(f"{name:36s} {(inspect.getdoc(fn) or '').splitlines()[0] if fn.__doc__ else ''}")
        return 0
    if args.job not in JOBS or not args.tables_dir or not args.out_dir:
        parser.error("give a known job, a tables folder and an output folder")
    spark = build_session(f"millrace-{args.job}")
    fn = JOBS[args.job]
    kwargs = {"out_dir": args.work} if args.work and "out_dir" in inspect.signature(fn).parameters else {}
    result = fn(spark, args.tables_dir, **kwargs)
    result.write.mode("overwrite" if args.replace else "errorifexists").parquet(args.out_dir)
    return 0


if __name__ == "__main__":
    sys.exit(main())
