"""Properties: dictionary round trips, partitioning invariance, exactly-once ingestion."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from moodflow.operators import features as feat
from moodflow.operators.dictionary import decode, encode
from moodflow.operators.naive_bayes import SentimentModel
from moodflow.plans import common as P
from moodflow.streaming import ingest as I


def test_decode_inverts_encode(spark, sf_small):
    train = P.xml_training_rows(spark, sf_small)
    vocab = feat.build_vocabulary(train)
    tokens = train.select("file_id", "record_no", F.posexplode("terms").alias("pos", "term"))
    back = decode(encode(tokens, vocab, "term", "term_id"), vocab, "term", "term_id")
    a = sorted(tuple(r) for r in tokens.collect())
    b = sorted(tuple(r) for r in back.select("file_id", "record_no", "pos", "term").collect())
    assert a == b
    ids = [r.term_id for r in vocab.orderBy("term").collect()]
    assert ids == list(range(len(ids)))


def _tables(model):
    return (
        sorted(tuple(r) for r in model.vocabulary.collect()),
        sorted(tuple(r) for r in model.idf.collect()),
        sorted((r.label, r.term_id, round(r.log_prob, 9)) for r in model.likelihoods.collect()),
        sorted((r.label, r.n, round(r.log_prior, 12)) for r in model.priors.collect()),
    )


def test_repartitioning_changes_nothing(spark, sf_small):
    train = P.xml_training_rows(spark, sf_small).persist()
    one = _tables(SentimentModel.fit(train.coalesce(1)))
    many = _tables(SentimentModel.fit(train.repartition(13, "doc_id")))
    assert one == many
    train.unpersist()


def test_ingest_publishes_each_line_once_across_restarts(spark, scratch):
    # Made-up status lines for the test.
    def status(i, lang="en"):
        return json.dumps({"id": i, "lang": lang, "text": f"text {i}", "created_at": "Tue Nov 11 11:11:11 +0000 2014"})

    src = os.path.join(scratch, "lines")
    sink, ck = os.path.join(scratch, "records"), os.path.join(scratch, "ck")
    t0 = dt.datetime(2014, 11, 11, 11, 0, 0)
    shards = [("shard-a", 0, 2**128 - 1)]

    def deliver(i, rows):
        spark.createDataFrame(rows, I.STATUS_LINE_SCHEMA).write.parquet(os.path.join(src, f"part={i}"))
        q = I.start_ingest(I.read_status_lines(spark, src), sink, ck, shards, trigger={"availableNow": True})
        q.awaitTermination()

    deliver(0, [(1, t0, status(1)), (2, t0, status(2, "de")), (3, t0, "not json")])
    deliver(1, [(4, t0, status(4)), (5, t0, status(1))])
    deliver(2, [])
    pub = I.read_published(spark, sink).collect()
    assert sorted(r.seq_no for r in pub) == [1, 4, 5]
    assert {r.partition_key for r in pub} == {"one"} and {r.shard_id for r in pub} == {"shard-a"}
    assert sorted(r.content for r in pub) == ["text 1", "text 1", "text 4"]
