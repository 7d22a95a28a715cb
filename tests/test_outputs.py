"""Written outputs: folder layout, record format and no empty files."""

import glob
import os

from millrace.operators.applogs import OUTPUT_FIELDS
from millrace.plans import applogs
from millrace.sources.files import file_inventory


def _lines(folder):
    out = []
    for path in glob.glob(os.path.join(folder, "part-*")):
        assert os.path.getsize(path) > 0, path
        with open(path, encoding="utf-8") as fh:
            out.extend(fh.read().split("\n")[:-1])
    return out


def test_app_logs_split_by_platform(spark, odd, workdir):
    out = os.path.join(workdir, "applogs")
    records = applogs.app_log_clean(spark, odd, out)
    want = {}
    for r in records.collect():
        fields = [str(r.log_id)] + ["null" if r[f] is None else r[f] for f in OUTPUT_FIELDS]
        want.setdefault(r.platform, []).append("\u0001".join(fields))
    assert sorted(os.listdir(out)) == sorted(want)
    for platform, lines in want.items():
        assert sorted(_lines(os.path.join(out, platform))) == sorted(lines)


def test_delimited_reader_modes(spark, workdir):
    import pytest
    from pyspark.sql import types as T

    from millrace.sources.files import delimited_rejects, read_delimited

    folder = os.path.join(workdir, "lines")
    os.makedirs(folder)
    # made-up order lines: a good one, a null text field, a bad number, a short line
    with open(os.path.join(folder, "part-0.txt"), "w", encoding="utf-8") as fh:
        fh.write("o1,lamp,2\no2,null,3\no3,mug,x\no4,cup\n")
    schema = T.StructType([T.StructField("order_id", T.StringType()), T.StructField("product", T.StringType()),
                           T.StructField("quantity", T.IntegerType())])
    kept = sorted(tuple(r) for r in read_delimited(spark, folder, schema, ",", on_error="drop").collect())
    assert kept == [("o1", "lamp", 2), ("o2", None, 3)]
    assert sorted(r.line for r in delimited_rejects(spark, folder, schema, ",").collect()) == ["o3,mug,x", "o4,cup"]
    with pytest.raises(Exception, match="malformed record"):
        read_delimited(spark, folder, schema, ",").collect()


def test_command_line_writes_result_once(spark, odd, workdir):
    import pytest

    from millrace import cli

    out = os.path.join(workdir, "top_words")
    assert cli.main(["word_top_k", odd, out]) == 0
    assert spark.read.parquet(out).columns == ["rank", "word", "count"]
    with pytest.raises(Exception):
        cli.main(["word_top_k", odd, out])
    assert cli.main(["word_top_k", odd, out, "--replace"]) == 0


def test_file_inventory_lists_a_tree(spark, workdir):
    os.makedirs(os.path.join(workdir, "deeper"))
    for name, text in (("a.txt", "é\n"), ("deeper/b", "12345"), ("empty", ""), ("_hidden", "1"), (".dot", "1")):
        with open(os.path.join(workdir, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    assert sorted(map(tuple, file_inventory(spark, workdir).collect())) == [("a.txt", 3), ("b", 5)]
    assert [r.name for r in file_inventory(spark, workdir, recursive=False).collect()] == ["a.txt"]
