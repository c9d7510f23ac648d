"""CLI for writing to and reading from topics: ``python -m wakeline.topic_tool produce|consume``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from wakeline.session import build_session
from wakeline.sinks.producer import forward_to_broker, produce_by_path
from wakeline.sinks.topics import describe_records, write_dump
from wakeline.sources.keyed_text import KeyedTextFormat, read_text_folder
from wakeline.sources.topics import parse_broker_servers, read_topics
from wakeline.storage import Location


def _produce(spark: SparkSession, options: argparse.Namespace) -> None:
    text_format = KeyedTextFormat(options.key_delimiter, options.record_delimiter)
    files = read_text_folder(spark, options.files, options.topic)
    bootstrap_servers = parse_broker_servers(options.sink)
    if bootstrap_servers and not options.journal:
        raise SystemExit(
            "sending to a broker needs --journal, to remember which files were sent"
        )
    output_dir = Location(spark, options.journal if bootstrap_servers else options.sink)
    produce_by_path(files, output_dir, text_format)
    if bootstrap_servers:
        forward_to_broker(output_dir, bootstrap_servers, dict(options.broker_settings))


def _consume(spark: SparkSession, options: argparse.Namespace) -> None:
    records_df = read_topics(
        spark, options.source, [options.topic], dict(options.broker_settings)
    )
    write_dump(describe_records(records_df), Location(spark, options.dump))


def _parse_broker_setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator or not name.startswith("kafka."):
        raise argparse.ArgumentTypeError("write a broker setting as kafka.NAME=VALUE")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline.topic_tool")
    subparsers = parser.add_subparsers(required=True)

    produce_parser = subparsers.add_parser(
        "produce", help="send the keyed text files that are new"
    )
    produce_parser.set_defaults(run=_produce)
    produce_parser.add_argument("--topic", required=True)
    produce_parser.add_argument(
        "--files", required=True, help="folder of text files, sent oldest first"
    )
    produce_parser.add_argument(
        "--sink", required=True, help="kafka://servers or a folder"
    )
    produce_parser.add_argument(
        "--journal", help="folder that keeps what was sent to a broker"
    )
    produce_parser.add_argument(
        "--key-delimiter", default=KeyedTextFormat.key_delimiter
    )
    produce_parser.add_argument(
        "--record-delimiter", default=KeyedTextFormat.record_delimiter
    )

    consume_parser = subparsers.add_parser(
        "consume", help="dump a topic as text, from its earliest record"
    )
    consume_parser.set_defaults(run=_consume)
    consume_parser.add_argument("--topic", required=True)
    consume_parser.add_argument(
        "--source", required=True, help="kafka://servers or a folder"
    )
    consume_parser.add_argument(
        "--dump", required=True, help="folder that gets the text"
    )
    for subparser in (produce_parser, consume_parser):
        subparser.add_argument(
            "--broker-setting",
            dest="broker_settings",
            type=_parse_broker_setting,
            action="append",
            default=[],
            metavar="kafka.NAME=VALUE",
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.run(spark or build_session(), options)


if __name__ == "__main__":
    main()
