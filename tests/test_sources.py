"""Line readers, the delimited splitter and the purchase-line rules on
hand-made lines, including malformed ones."""

from __future__ import annotations

import decimal
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType, StructField, StructType

from tillpoint.operators import purchases as ops
from tillpoint.sources.lines import read_lines, split_columns


def test_read_lines_keeps_file_order_and_blank_lines(spark):
    folder = tempfile.mkdtemp()
    with open(os.path.join(folder, "genres.txt"), "w") as fh:
        fh.write("unknown|0\nAction|1\n\nComedy|2|extra\nAdventure|1\n")
    lines = read_lines(spark, folder).repartition(3)
    ordered = [r.value for r in lines.orderBy("pos").collect()]
    assert ordered == ["unknown|0", "Action|1", "", "Comedy|2|extra", "Adventure|1"]


SCHEMA = StructType([StructField("user_id", StringType()), StructField("product", StringType()),
                     StructField("price", DecimalType(18, 2))])


def test_split_columns_policies(spark):
    df = spark.createDataFrame([("u1,pen,2.50,extra",), ("u1,pen",), ("u1,pen,abc",), (",,1",)], "value string")
    reasons = sorted(str(r.reason) for r in split_columns(df, ",", SCHEMA, on_error="keep").collect())
    assert reasons == ["None", "None", "bad_value", "too_few_fields"]
    dropped = split_columns(df, ",", SCHEMA, on_error="drop").collect()
    assert [(r.user_id, r.product, r.price) for r in dropped] == [
        ("u1", "pen", decimal.Decimal("2.50")), ("", "", decimal.Decimal("1.00"))]
    with pytest.raises(Exception):
        split_columns(df, ",", SCHEMA, on_error="fail").collect()


def test_purchase_line_rules(spark):
    # made-up purchase lines covering the malformed and odd forms
    lines = ["u1,pen,2.50,extra", " u1,pen, 2.50 ", ",,1", "u1,pen,-1e1", "u1,pen,1.005",
             "u1,pen,nan", "u1,pen,abc", "u1,pen", "", 'u1,"a,b",1', "u1,pen,$2", "u1,pen,2.5\r",
             "u1,pen,123456789012345678901", "u1,pen,٣"]
    feed = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "msg_id long, line string")
    got = {r.msg_id: (r.user_id, r.product, r.price, r.reason)
           for r in ops.classified(feed).collect()}
    D = decimal.Decimal
    assert got[0] == ("u1", "pen", D("2.50"), None)
    assert got[1] == (" u1", "pen", D("2.50"), None)
    assert got[2] == ("", "", D("1.00"), None)
    assert got[3][2] == D("-10.00") and got[4][2] == D("1.01")
    for i in (5, 6, 9, 10, 12, 13):
        assert got[i][3] == "bad_price", lines[i]
    for i in (7, 8):
        assert got[i][3] == "too_few_fields"
    assert got[11][2] == D("2.50")


def test_repeated_messages_count_once(spark):
    rows = [(1, "a,p,1.00"), (1, "a,p,1.00"), (2, "a,p,1.00"), (3, "b,q,2.00"), (3, "b,q,2.00")]
    feed = spark.createDataFrame(rows, "msg_id long, line string")
    report = ops.purchase_report(ops.purchases(feed)).first()
    assert (report.num_purchases, report.unique_users, report.total_revenue) == (3, 2, decimal.Decimal("4.00"))
    assert (report.top_product, report.top_product_purchases) == ("p", 2)


def test_empty_feed_report(spark):
    feed = spark.createDataFrame([], "msg_id long, line string")
    r = ops.purchase_report(ops.purchases(feed)).collect()
    assert [tuple(x) for x in r] == [(0, 0, decimal.Decimal("0.00"), None, None)]
    assert ops.top_product(ops.purchases(feed)).count() == 0


def test_ranking_ties_go_to_smaller_product(spark):
    rows = [(i, f"u{i},{p},1") for i, p in enumerate(["b", "a", "c", "c", "é", "é"])]
    feed = spark.createDataFrame(rows, "msg_id long, line string")
    ranking = [(r["rank"], r.product, r.purchases)
               for r in ops.product_ranking(ops.purchases(feed)).orderBy("rank").collect()]
    assert ranking == [(1, "c", 2), (2, "a", 1), (3, "b", 1), (4, "é", 1), (5, "é", 1)]


def test_folder_stream_lines_get_distinct_ids(spark, tmp_path):
    from tillpoint.sources.streams import folder_lines

    src = tmp_path / "in"
    src.mkdir()
    for i in range(3):
        (src / f"part-{i}.txt").write_text("u1,pen,1.00\nu2,ink,2.00\n")
    seen = []
    query = (folder_lines(spark, str(src)).writeStream
             .foreachBatch(lambda df, _: seen.extend(r.msg_id for r in df.collect()))
             .option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert len(seen) == 6 and len(set(seen)) == 6


def test_tab_separated_lines_against_a_schema(spark):
    from pyspark.sql.types import IntegerType

    schema = StructType([StructField("name", StringType()), StructField("size", IntegerType())])
    df = spark.createDataFrame([("a\t1",), ("b\t2\textra",), ("c",), ("d\tx",), ("\t3",)], "value string")
    out = sorted((r.name, r.size, r.reason) for r in split_columns(df, "\t", schema, on_error="keep").collect())
    assert out == [("", 3, None), ("a", 1, None), ("b", 2, None), ("c", None, "too_few_fields"),
                   ("d", None, "bad_value")]


def test_whole_files_feed_the_post_parser(spark, tmp_path):
    from tillpoint.operators.newsgroups import parse_posts
    from tillpoint.sources.lines import read_whole_files

    # made-up posts laid out as split/newsgroup/doc_id files
    for group, doc, text in [("sci.space", "1", "Subject: orbit\nLines: 2\n\nburn\nrepeat\n"),
                             ("rec.autos", "1", "From: a@b.invalid\n\nengine\n")]:
        folder = tmp_path / "train" / group
        folder.mkdir(parents=True, exist_ok=True)
        (folder / doc).write_text(text)
    files = read_whole_files(spark, str(tmp_path / "train" / "*" / "*"))
    posts = files.select(F.regexp_extract("path", r"(train/[^/]+/[^/]+)$", 1).alias("path"), "raw")
    rows = {(r.newsgroup, r.doc_id): r for r in parse_posts(posts).collect()}
    assert rows[("sci.space", "1")].subject == "orbit" and rows[("sci.space", "1")].lines == 2
    assert rows[("sci.space", "1")].body == "burn\nrepeat\n"
    assert rows[("rec.autos", "1")].from_addr == "a@b.invalid"
