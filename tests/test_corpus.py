"""Delimited and XML corpus readers and the XML writer."""

import os


from moodflow.operators.labels import filter_labels, primary_label
from moodflow.sources import corpus as C

# Made-up corpus lines for the test.
LINES = [
    '1%%%positive%%%I "love"   this\r',
    "2%%%negative%%%so bad%%%extra",
    "3%%%neutral%%%fine",
    "4%%%Positive%%%fine",
    "5%%%positive%%%",
    "6%%%negative",
    "",
    "7 positive nice",
]


def _lines(spark):
    return spark.createDataFrame([(i, l) for i, l in enumerate(LINES)], "line_id long, line string")


def test_scan_delimited(spark):
    from pyspark.sql import Observation

    obs = Observation("scan")
    rows = sorted(C.scan_delimited_corpus(_lines(spark), observation=obs).collect(), key=lambda r: r.line_id)
    got = [(r.doc_id, r.label, r.text) for r in rows]
    assert got == [
        ("1", "positive", 'I "love"   this'),
        ("2", "negative", "so bad"),
        ("3", "neutral", "fine"),
        ("4", "Positive", "fine"),
        ("5", "positive", ""),
    ]
    assert obs.get["dropped_lines"] == 3


def _tweet(newid, topics="<TOPICS><D>positive</D></TOPICS>", body="<TEXT><BODY> nice café </BODY></TEXT>", split="TRAIN"):
    return (f'<TWEET TOPICS="YES" LEWISSPLIT="{split}" OLDID="{newid}" NEWID="{newid}">\n'
            f"<DATE>11-NOV-2014 11:11:11.11</DATE>\n{topics}\n<PLACES></PLACES>\n{body}\n</TWEET>\n\n")


def _files(spark, files):
    rows = [(i, path, content.encode("latin-1")) for i, (path, content) in enumerate(files)]
    return spark.createDataFrame(rows, "file_id long, path string, content binary")


def test_scan_xml_cases(spark):
    content = "".join([
        _tweet("007"),
        _tweet("8", topics="<TOPICS><D>negative</D><D>positive</D><D>negative</D></TOPICS>"),
        _tweet("9", topics=""),
        _tweet("10", topics="<TOPICS><D> positive </D></TOPICS>"),
        _tweet("11", topics="", body="<PLACES><D>positive</D></PLACES><TEXT><BODY>x</BODY></TEXT>"),
        _tweet("12", body="<TEXT><BODY></BODY></TEXT>"),
        _tweet("13", body="<TEXT><BODY>a &amp; b</BODY></TEXT>"),
        _tweet("14", body="<TEXT><BODY>a & b <3</BODY></TEXT>"),
        _tweet("15", body="<BODY>direct</BODY>"),
        _tweet("16", body="<TEXT><TITLE>t</TITLE><BODY>a <b>bold</b> &lt;i&gt; c</BODY></TEXT>"),
    ])
    files = C.select_corpus_files(_files(spark, [("data/a.xml", content), ("data/notes.txt", _tweet("99")),
                                                 ("data/old/b.xml", _tweet("98")), ("data/c.XML", _tweet("97"))]))
    docs = {r.doc_id: (r.record_no, r.body, r.labels) for r in C.scan_xml_corpus(files).collect()}
    assert set(docs) == {"007", "8", "9", "10", "11", "12", "13", "15", "16"}
    assert docs["007"] == (1, "nice café", ["positive"])
    assert docs["8"][2] == ["negative", "positive", "negative"]
    assert docs["9"][2] == [] and docs["11"][2] == []
    assert docs["10"][2] == [" positive "]
    assert docs["12"][1] == "" and docs["13"][1] == "a & b" and docs["15"][1] == "direct"
    assert docs["16"][1] == "a bold <i> c"
    bad = C.xml_quarantine(files).collect()
    assert [(r.record_no, 'NEWID="14"' in r.raw) for r in bad] == [(8, True)]
    kept = primary_label(filter_labels(C.scan_xml_corpus(files)))
    got = {r.doc_id: r.label for r in kept.collect()}
    assert got == {"007": "positive", "8": "negative", "12": "positive", "13": "positive", "15": "positive", "16": "positive"}


def test_xml_round_trip(spark, scratch):
    rows = C.to_tweet_rows(C.scan_delimited_corpus(_lines(spark)))
    extra = spark.createDataFrame(
        [(100, "x&y", "positive", 'a & b <3 > "q" ’s \\ é')], "line_id long, doc_id string, label string, text string"
    )
    rows = rows.unionByName(C.to_tweet_rows(extra))
    path = os.path.join(scratch, "xml")
    C.write_xml_corpus(rows, path, files=2)
    assert all(f.endswith(".xml") or f.startswith((".", "_")) for f in os.listdir(path))
    back = C.scan_xml_folder(spark, path)
    got = sorted((r.doc_id, r.body, tuple(r.labels)) for r in back.collect())
    want = sorted(
        (r.doc_id, r.body, (r.topic,) if r.topic else ()) for r in rows.collect()
    )
    assert got == want


def test_xml_holds_any_text(spark, scratch):
    bodies = ["bell \a here", "\ufffe", "\uffff\x00", " edges ", "a\r\nb", "50%+1 &amp; <b>", "</TWEET>", "\U0001f600", "", None]
    rows = spark.createDataFrame([(f"{i}\t" if i == 7 else str(i), None, b) for i, b in enumerate(bodies)],
                                 "doc_id string, topic string, body string")
    path = os.path.join(scratch, "xml")
    C.write_xml_corpus(rows, path, files=1)
    got = {r.doc_id: r.body for r in C.scan_xml_folder(spark, path).collect()}
    assert got == {r.doc_id: r.body or "" for r in rows.collect()}


def test_large_xml_files_are_split_among_tasks(spark, scratch):
    rows = spark.range(3000).selectExpr("string(id) doc_id", "'positive' topic", "repeat('x<y ', 20) || id body")
    path = os.path.join(scratch, "xml")
    C.write_xml_corpus(rows, path, files=1)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50000")
    try:
        records = C.read_xml_folder(spark, path)
        assert records.rdd.getNumPartitions() > 5
        docs = C.scan_xml_folder(spark, path).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert {(r.doc_id, r.body) for r in docs} == {(r.doc_id, r.body) for r in rows.collect()}
    assert len({(r.file_id, r.record_no) for r in docs}) == len(docs) == 3000
