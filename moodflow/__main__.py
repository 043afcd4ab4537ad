"""Command line: run a named job, or start the serving stream.

    python -m moodflow job serving_jobs.serve_sentiment_windows /data/tables --out /data/windows
    python -m moodflow train /data/tables /models/current
    python -m moodflow serve /models/current /data/records /data/sentiment

``job`` runs ``moodflow.plans.<module>.<function>`` over a folder of tables
and writes the result as parquet (or shows it).  ``train`` fits the model on
the XML corpus table and writes the bundle.  ``serve`` runs the serving
stream over a folder of record files with a 10-second trigger until stopped.
"""

from __future__ import annotations

import argparse
import importlib

from pyspark.sql import SparkSession

from moodflow.session import configure


SHOWN_ROWS = 20


def _session() -> SparkSession:
    # The web UI stays off unless the deployment turns it on.
    builder = SparkSession.builder.appName("moodflow").config("spark.ui.enabled", "false")
    return configure(builder.getOrCreate())


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodflow")
    sub = parser.add_subparsers(dest="command", required=True)
    job = sub.add_parser("job", help="run a named job over a folder of tables")
    job.add_argument("name", help="<module>.<function> under moodflow.plans")
    job.add_argument("tables")
    job.add_argument("--out", help="write the result here as parquet instead of showing it")
    job.add_argument("--overwrite", action="store_true", help="replace an existing --out folder")
    train = sub.add_parser("train", help="fit the model on the XML corpus and write the bundle")
    train.add_argument("tables")
    train.add_argument("bundle")
    serve = sub.add_parser("serve", help="serve a folder of record files with a saved bundle")
    serve.add_argument("bundle")
    serve.add_argument("records")
    serve.add_argument("out")
    serve.add_argument("--trigger", default="10 seconds")
    args = parser.parse_args(argv)
    spark = _session()

    if args.command == "job":
        module, _, func = args.name.rpartition(".")
        df = getattr(importlib.import_module(f"moodflow.plans.{module}"), func)(spark, args.tables)
        if args.out:
            df.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
        else:
            df = df.persist()
            df.show(SHOWN_ROWS, truncate=False)
            if len(df.take(SHOWN_ROWS + 1)) > SHOWN_ROWS:
                print(f"These are the first {SHOWN_ROWS} rows only; --out writes all of them.")
    elif args.command == "train":
        from moodflow.operators.naive_bayes import SentimentModel
        from moodflow.plans import common as P

        docs = P.labelled_documents(spark, args.tables)
        model = SentimentModel.fit(P.training_rows(docs), label_docs=docs)
        model.save(args.bundle)
        model.release()
    else:
        from moodflow.operators.naive_bayes import SentimentModel
        from moodflow.sources.records import read_records
        from moodflow.streaming.serving import ServingLayout, start_serving

        model = SentimentModel.load(spark, args.bundle)
        stream = read_records(spark, args.records, streaming=True)
        query = start_serving(stream, model, ServingLayout(args.out), {"processingTime": args.trigger})
        query.awaitTermination()


if __name__ == "__main__":
    main()
