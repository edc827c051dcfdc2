"""Run one job from the command line and write its result as Parquet.

    spark-submit --py-files postlens.zip -m postlens kmeans_tfidf /data/posts /data/out/kmeans
    python -m postlens compare_classifiers /data/posts /data/out/compare

The job name is any public function ``job(spark, folder)`` of the plan and streaming
modules.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from postlens.plans import captures, classifiers, clusters, corpus, feed, posts
from postlens.streaming import jobs as streams

MODULES = [posts, feed, captures, corpus, classifiers, clusters, streams]


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"no job named {name!r}")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="postlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. kmeans_tfidf")
    parser.add_argument("folder", help="folder holding the tables as Parquet files")
    parser.add_argument("out", help="where to write the result (Parquet)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"postlens-{args.job}").getOrCreate()
    find_job(args.job)(spark, args.folder).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
