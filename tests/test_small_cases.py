"""Hand-built inputs with odd rows, checked against worked-out answers or brute force."""

import json
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from millrace.operators import applogs, cells, graph, orders, text, weblogs
from millrace.operators.windows import global_row_number, running_total


def test_word_count_split_rules(spark):
    lines = spark.createDataFrame([("red Red  red ",), (" blue",), ("",), ("  ",), ("a\tb　c",)], "line string")
    got = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert got == {"red": 2, "Red": 1, "blue": 1, "": 3, "a\tb　c": 1}
    upper = {r.word: r["count"] for r in text.word_count_ignore_case(lines).collect()}
    assert upper["RED"] == 3 and upper["BLUE"] == 1 and upper[""] == 3
    special = spark.createDataFrame([("straße ﬁx İz",)], "line string")
    assert {r.word for r in text.word_count_ignore_case(special).collect()} == {"STRASSE", "FIX", "İZ"}
    assert sum(r["count"] for r in text.word_count(lines).collect()) == \
        sum(r["count"] for r in text.word_count_ignore_case(lines).collect())


def test_map_aggregate_matches_word_count(spark):
    lines = spark.createDataFrame([("a b a",), ("",), ("c  a",)], "line string")
    pairs = {r.key: r.value for r in text.map_aggregate(lines, "words", "sum").collect()}
    counts = {r.word: r["count"] for r in text.word_count(lines).collect()}
    assert pairs == counts
    lengths = {r.key: r.value for r in text.map_aggregate(lines, "word_length", "max").collect()}
    assert lengths["a"] == 1 and lengths[""] == 0


def test_top_n_ties_and_short_orders(spark):
    rows = [("o1", "u1", "lamp", "50.00", 2), ("o1", "u1", "pen", "4.00", 10),
            ("o1", "u1", "mug", "20.00", 2), ("o2", "u2", "茶", "3.50", 1),
            ("o3", "u3", None, "1.00", 1), ("o3", "u3", "x", None, 1), ("o4", "u4", "y", "9.99", 0)]
    df = spark.createDataFrame(rows, "order_id string, user_id string, product string, price string, quantity int") \
        .withColumn("price", F.col("price").cast("decimal(12,2)"))
    got = [(r.order_id, r.rank, r.product, str(r.amount)) for r in
           orders.top_n_per_order(df, 2).orderBy("order_id", "rank").collect()]
    assert got == [("o1", 1, "lamp", "100.00"), ("o1", 2, "mug", "40.00"), ("o2", 1, "茶", "3.50"),
                   ("o4", 1, "y", "0.00")]


def test_enrich_orders_defaults_and_latest_product(spark):
    facts = spark.createDataFrame([(1, "20240101", "p1", 2), (2, "20240102", "p9", 1), (3, "20240103", None, 4)],
                                  "order_id bigint, order_date string, product_id string, amount int")
    items = spark.createDataFrame([("p1", "old", 7, 1.5, 1), ("p1", "new", 7, 2.5, 2), ("p2", "unsold", 8, 9.0, 3),
                                   ("p3", None, None, 1.0, 4)],
                                  "product_id string, name string, category_id int, price float, row_no bigint")
    cur = orders.current_rows(items, "product_id", "row_no", ["name", "category_id", "price"])
    got = {r.order_id: (r.name, r.category_id, r.price) for r in
           orders.enrich_orders(facts, cur, "product_id", {"category_id": 0, "price": 0.0}).collect()}
    assert got == {1: ("new", 7, 2.5), 2: (None, 0, 0.0), 3: (None, 0, 0.0)}
    shuffled = {r.order_id: (r.name, r.category_id, r.price) for r in
                orders.enrich_orders(facts, cur, "product_id", {"category_id": 0, "price": 0.0},
                                     broadcast_rows=0).collect()}
    assert shuffled == got
    matched_null = spark.createDataFrame([(4, "d", "p3", 1)], facts.schema)
    row = orders.enrich_orders(matched_null, cur, "product_id", {"category_id": 0, "price": 0.0}).first()
    assert row.name is None and row.category_id is None and row.price == 1.0


def test_friend_pairs_and_common_friends(spark):
    lines = spark.createDataFrame([("p:x,y",), ("q:y,x,z",), ("r:z,z",), ("s:w",), ("nocolon",), ("t:,",),
                                   ("q:y,x,z",), ("u:u",)], "line string")
    edges = graph.friend_edges(lines)
    assert ("u", "u") in {(r.person, r.friend) for r in edges.collect()}
    pairs = {(r.person_a, r.person_b, r.friend) for r in graph.friend_pairs(edges).collect()}
    assert pairs == {("p", "q", "x"), ("p", "q", "y"), ("q", "r", "z")}
    common = {(r.person_a, r.person_b): r.friends for r in graph.common_friends(graph.friend_pairs(edges)).collect()}
    assert common == {("p", "q"): "x y", ("q", "r"): "z"}


def test_tiled_pairs_equal_brute_force(spark):
    # Made-up lists where one friend is listed by most people.
    lines = [f"m{i:03d}:star,f{i % 7},f{i % 3}" for i in range(120)]
    edges = graph.friend_edges(spark.createDataFrame([(x,) for x in lines], "line string"))
    tiled = graph.friend_pairs(edges, hot_degree=5, rows_per_tile=8)
    plain = edges.alias("a").join(edges.alias("b"), "friend").where(F.col("a.person") < F.col("b.person")) \
        .select(F.col("a.person").alias("person_a"), F.col("b.person").alias("person_b"), "friend")
    assert sorted(tiled.collect()) == sorted(plain.collect())
    assert tiled.where("friend = 'star'").count() == 120 * 119 // 2
    # every friend tiled, one person per tile: each pair comes from a block of two tiles
    finest = graph.friend_pairs(edges, hot_degree=0, rows_per_tile=1)
    assert sorted(finest.collect()) == sorted(plain.collect())


def test_pairs_are_spread_by_their_number(spark):
    # Made-up lists: few lines, but 40 people list the same friend.
    lines = [f"m{i:02d}:star,f{i % 20}" for i in range(40)] + ["m00:star", None, "nobody:"]
    edges = graph.friend_edges(spark.createDataFrame([(x,) for x in lines], "line string"))
    tasks = graph.pair_tasks(edges, pairs_per_task=100)
    assert tasks == 8  # 780 pairs by the star, 20 by the others
    pairs = graph.friend_pairs(edges, tasks=tasks)
    common = graph.common_friends(pairs, tasks)
    assert pairs.rdd.getNumPartitions() == common.rdd.getNumPartitions() == tasks
    found = {(r.person_a, r.person_b): r.friends for r in common.collect()}
    assert len(found) == 780 and found["m00", "m20"] == "f0 star" and found["m00", "m01"] == "star"
    assert graph.pair_tasks(edges.where("friend = 'none'")) == 1


def test_running_total_equals_window(spark):
    # Made-up messages: one key holds most rows, one number is missing.
    rows = [(i, 0 if i % 4 else 1, None if i == 7 else i, i * 3 % 50) for i in range(200)]
    df = spark.createDataFrame(rows, "msg_id bigint, task int, num int, t int")
    got = running_total(df, "num", ["t", "msg_id"], ["task"]).select("msg_id", "running_total")
    w = Window.partitionBy("task").orderBy("t", "msg_id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("msg_id", F.sum(F.coalesce("num", F.lit(0))).over(w).alias("running_total"))
    assert sorted(got.collect()) == sorted(want.collect())
    numbered = global_row_number(df, [F.col("t").desc(), "msg_id"], "n").orderBy("n").collect()
    assert [r.n for r in numbered] == list(range(1, 201))


def _header(**over):
    base = {f: f"v-{f}" for f in applogs.REQUIRED_FIELDS}
    base["device_id"] = "d"
    base.update(over)
    return json.dumps({"header": {k: v for k, v in base.items() if v is not ...}})


def test_app_log_rules(spark):
    # Made-up SDK log lines covering the platform and user-id rules.
    cases = [
        (1, _header(os_name="android", android_id="a")),
        (2, _header(os_name="android", android_id=" ")),
        (3, _header(os_name="android")),
        (4, _header(os_name=" android", android_id="a")),
        (5, _header(os_name="Android", android_id="a")),
        (6, _header(os_name="ios", android_id="a")),
        (7, _header(os_name="android", sdk_ver="\t")),
        (8, _header(os_name="android", net_type="　")),
        (9, _header(os_name="android", app_id=None)),
        (10, _header(os_name="android", pid=...)),
        (11, '{"header": null}'),
        (12, '{"body": {}}'),
        (13, '{"header": {"sdk_ver": "1"'),
        (14, _header(os_name="android", country=" ", commit_time=12)),
        (15, _header(os_name="android") + " junk"),
        (16, _header(os_name="android").replace('"', "'")),
        (17, "[" + _header(os_name="android") + "]"),
        (18, _header(os_name="android")[:-1]),
        (19, _header(os_name="android") + "," + _header(os_name="ios")),
        (20, _header(os_name="android") + "]"),
        (21, _header(os_name="android") + "] junk"),
        (22, _header(os_name="android")[:-1] + ', "body": NaN}'),
        (23, _header(os_name="android", commit_time=12).replace(": 12", ": NaN")),
        (24, ""),
    ]
    df = spark.createDataFrame(cases, "log_id bigint, line string")
    got = {r.log_id: (r.user_id, r.platform) for r in applogs.clean_app_logs(df, "line", ("log_id",)).collect()}
    assert got == {1: ("a", "android"), 2: ("d", "android"), 3: ("d", "android"), 4: ("a", "ios"),
                   5: ("d", "ios"), 6: ("d", "ios"), 14: ("d", "android")}
    row = applogs.clean_app_logs(df, "line", ("log_id",)).where("log_id = 14").first()
    assert row.commit_time == "12" and row.country == " " and row.city is None


def test_broadcast_check_measures_rows_and_bytes(spark):
    from millrace.operators.joins import is_small, measure

    df = spark.createDataFrame(
        [(1, "abc", b"\x00\x01", [1, 2]), (2, None, None, None), (3, "é", b"", [])],
        "id int, name string, raw binary, xs array<int>")
    rows, size = measure(df)
    # 8 bytes per row, 4 per int, string and binary by length, arrays by JSON text
    assert rows == 3
    assert size == (8 + 4 + 3 + 2 + 5) + (8 + 4) + (8 + 4 + 2 + 0 + 2)
    assert is_small(df, max_rows=3, max_bytes=size)
    assert not is_small(df, max_rows=2, max_bytes=size)
    assert not is_small(df, max_rows=3, max_bytes=size - 1)
    empty = df.where("id < 0")
    assert measure(empty) == (0, 0)


def test_friend_suggestions_brute_force(spark):
    # Made-up adjacency lists with a popular friend, self-listing, people without a list and repeated lines.
    lines = ["a:x,y,z,b", "b:x,y,a,d", "c:x,y,z", "d:z", "e:x", "a:x", "f:f,x", "g:", "h:q", "x:a,c,e,f,x", "y:c,d,e", "z:e,h,h"]
    edges = graph.friend_edges(spark.createDataFrame([(x,) for x in lines], "line string"))
    got = {(r.person, r.suggested): (r.shared, r.rank) for r in graph.friend_suggestions(edges, k=2).collect()}
    lists = {}
    for line in lines:
        person, friends = line.split(":", 1)
        lists.setdefault(person, set()).update(f for f in friends.split(",") if f)
    want = {}
    for p in lists:
        shared = Counter(q for f in lists[p] for q in lists.get(f, ()) if q != p and q not in lists[p])
        for rank, (neg, q) in enumerate(sorted((-n, q) for q, n in shared.items())[:2], 1):
            want[(p, q)] = (-neg, rank)
    assert got == want and max(n for n, _ in want.values()) == 3


def test_visits_split_after_more_than_half_an_hour(spark):
    def line(time, agent="made-up", status=200, size="10", rest=""):
        return (f'192.0.2.1 - - [{time} +0000] "GET / HTTP/1.1" {status} {size} "-" "{agent}"{rest}',)

    day = "05/Mar/2026"
    lines = [line(f"{day}:10:00:00"), line(f"{day}:10:30:00", status=404, size="-"), line(f"{day}:11:00:01"),
             line(f"{day}:10:10:00", agent=""), line("31/Feb/2026:10:00:00"), line(f"{day}:25:00:00"),
             line(f"{day}:10:00:00", rest=" x"), line(f"{day}:10:00:00", rest="\n"), ("",)]
    parsed = weblogs.parse_access_lines(spark.createDataFrame(lines, "line string"))
    assert parsed.where("at IS NULL").count() == 5
    got = {(r.agent, r.started.minute, r.ended.minute, r.requests, r.errors, r.bytes)
           for r in weblogs.join_visits(weblogs.visit_parts(parsed.where("at IS NOT NULL"))).collect()}
    assert got == {("made-up", 0, 30, 2, 1, 10), ("made-up", 0, 0, 1, 0, 10), ("", 10, 10, 1, 0, 10)}


def test_access_lines_are_cut_where_the_pattern_has_its_groups(spark):
    # Made-up lines, some damaged: quotes and brackets in odd places, missing or impossible parts.
    time = "[05/Mar/2026:10:00:00 +0000]"
    lines = [None, "", "x", f'a b c {time} "GET / HTTP/1.1" 200 - "-" ""', f'"a] "b [c {time} "" 404 {"9" * 18} "" "é x"',
             f'é𝒳 b [x {time} "G\nET" 099 05 "- 200 7" " [a] "', f'a b c {time} "GET" 200 {"9" * 19} "-" "q"',
             f'a b  {time} "GET" 200 5 "-" "q"', f'a b c d {time} "GET" 200 5 "-" "q"', f'a b c {time} "G"ET" 200 5 "-" "q"',
             'a b c [05/Mar/2026:10:00:00 +9999] "GET" 200 5 "-" "q"']
    parsed = weblogs.parse_access_lines(spark.createDataFrame([(x,) for x in lines], "line string"))
    group = [F.regexp_extract("line", weblogs.ACCESS_LINE + r"\z", i) for i in range(6)]
    assert parsed.where("at IS NOT NULL").count() == 3
    assert parsed.where(~F.col("address").eqNullSafe(group[1]) | ~F.col("agent").eqNullSafe(group[5])
                        | ~F.col("status").eqNullSafe(group[3].try_cast("int"))
                        | (F.col("bytes") != F.coalesce(group[4].try_cast("bigint"), F.lit(0)))).count() == 0
    assert "regexp_extract" not in parsed._jdf.queryExecution().optimizedPlan().toString()


def test_cell_changes_ignore_values_that_came_back(spark):
    rows = [("1", "f", "same", 1, b"a"), ("1", "f", "same", 15, b"b"), ("1", "f", "same", 20, b"a"),
            ("1", "f", "new", 11, b""), ("1", "f", "late", 21, b"x"),
            ("1", "f", "emptied", 10, b"a"), ("1", "f", "emptied", 12, b"")]
    store = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value binary")
    got = {(r.qualifier, r.change, r.old_value and bytes(r.old_value), bytes(r.new_value))
           for r in cells.changes_between(store, 10, 20).collect()}
    assert got == {("new", "added", None, b""), ("emptied", "changed", b"a", b"")}
