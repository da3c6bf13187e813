"""Command line: ``python -m fleetpulse <job> ...``.

Jobs: ``batch-tracking`` (journeys and throttle alerts from a frame dump), ``train-routes``
(route model from stored journeys), ``relabel`` (label stored journeys), ``load-frames``
(stored-frames table), ``repair-utf8`` (rewrite message values as valid UTF-8 lines) and
``fuel-stream`` (fuel-theft alerts from a topic or a folder of messages).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fleetpulse")
    jobs_parser = parser.add_subparsers(dest="job", required=True)

    p = jobs_parser.add_parser("batch-tracking")
    p.add_argument("--frames", required=True)
    p.add_argument("--format", default="json", choices=["json", "parquet"])
    p.add_argument("--model", required=True)
    p.add_argument("--journeys-store", required=True)
    p.add_argument("--alerts-store", required=True)

    p = jobs_parser.add_parser("train-routes")
    p.add_argument("--journeys", required=True, help="Parquet folder of stored journeys")
    p.add_argument("--model", required=True)

    p = jobs_parser.add_parser("relabel")
    p.add_argument("--journeys-store", required=True)
    p.add_argument("--new-store", required=True, help="new folder for the relabelled journeys")
    p.add_argument("--model", required=True)

    p = jobs_parser.add_parser("load-frames")
    p.add_argument("--frames", required=True)
    p.add_argument("--format", default="json", choices=["json", "parquet"])
    p.add_argument("--frames-store", required=True)
    p.add_argument("--rejects", required=True)

    p = jobs_parser.add_parser("repair-utf8")
    p.add_argument("--messages", required=True, help="Parquet folder of topic records")
    p.add_argument("--out", required=True)

    p = jobs_parser.add_parser("fuel-stream")
    p.add_argument("--messages", help="Parquet folder of topic records")
    p.add_argument("--bootstrap-servers")
    p.add_argument("--topic", default="telemetry")
    p.add_argument("--alerts-store", required=True)
    p.add_argument("--checkpoint", required=True)

    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"fleetpulse-{args.job}").getOrCreate()

    from fleetpulse.plans import jobs
    from fleetpulse.plans.messages import utf8_repair_job
    from fleetpulse.streaming.jobs import stream_fuel_alerts_job

    if args.job == "batch-tracking":
        written = jobs.batch_tracking_job(spark, args.frames, args.model, args.journeys_store,
                                          args.alerts_store, args.format)
        print(f"journeys written: {written.count()}")
    elif args.job == "train-routes":
        jobs.route_training_job(spark, spark.read.parquet(args.journeys), args.model).show()
    elif args.job == "relabel":
        relabelled = jobs.relabel_journeys_job(spark, args.journeys_store, args.new_store, args.model)
        print(f"journeys stored: {relabelled.count()}")
    elif args.job == "load-frames":
        frames = jobs.read_frames_checked(spark, args.frames, args.format)
        print(f"frames stored: {jobs.frames_load_job(frames, args.frames_store, args.rejects).count()}")
    elif args.job == "repair-utf8":
        print(f"lines written: {utf8_repair_job(spark.read.parquet(args.messages), args.out).count()}")
    elif args.job == "fuel-stream":
        emitted = stream_fuel_alerts_job(spark, args.alerts_store, args.checkpoint,
                                         messages_path=args.messages,
                                         bootstrap_servers=args.bootstrap_servers, topic=args.topic)
        print(f"alerts emitted: {emitted.count()}")


if __name__ == "__main__":
    main()
