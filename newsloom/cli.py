"""Corroborate news headlines across publishers and score them by social engagement.

Arguments can be kept in a settings file, one per line, and given as @FILE. Addresses and
credentials of a connector are the Spark settings spark.newsloom.<connector>.<option>.
"""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsloom.functions.text import TextCleaner
from newsloom.jobs import publishing, store_upkeep
from newsloom.jobs.rebuild import rebuild_store
from newsloom.operators.corroboration import PUBLISHERS, CorroborationRules
from newsloom.plans import catalog
from newsloom.session import build_session, get_connector_options
from newsloom.sources.headline_store import HeadlineStore
from newsloom.sources.table_set import TableSet
from newsloom.sources.tables import FILES_PER_TRIGGER, Tables, read_cleaner, read_table
from newsloom.sources.topics import BATCH_OFFSETS, LATEST, FolderTopic, KafkaTopic
from newsloom.streaming import headline_job, post_job
from newsloom.streaming.archive import TopicArchive
from newsloom.streaming.relays import start_kafka_relay
from newsloom.streaming.runner import (
    AVAILABLE_NOW,
    StreamRunConfig,
    await_all,
    await_first_trigger,
    stopping,
)

_KAFKA = "kafka:"
_DEFAULT_TRIGGERS = {
    "headlines": headline_job.DEFAULT_TRIGGER,
    "posts": post_job.DEFAULT_TRIGGER,
}
_OFFSETS_PER_TRIGGER = {"headlines": BATCH_OFFSETS, "posts": None}

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (default: the process arguments) and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    spark = build_session(f"newsloom {args.command}", dict(args.conf))
    args.run(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "newsloom", description=__doc__, fromfile_prefix_chars="@"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, **required_options: str
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        command.set_defaults(run=handler)
        for option, help_text in required_options.items():
            command.add_argument(f"--{option}", required=True, help=help_text)
        command.add_argument(
            "--conf",
            action="append",
            default=[],
            type=_parse_key_value,
            help="a Spark setting, KEY=VALUE",
        )
        return command

    store_help = "folder of the headline store"
    topic_help = "folder of the topic"
    source_help = f"{topic_help}, or {_KAFKA}NAME"
    data_help = "folder of the input tables"
    pages_help = "table of category pages"
    responses_help = "table of API responses"
    report_help = "folder for the messages per poll"

    add_command(
        "publish-headlines",
        _publish_headlines,
        pages=pages_help,
        responses=responses_help,
        topic=topic_help,
        report=report_help,
    )
    add_command(
        "publish-posts",
        _publish_posts,
        trends="table of trend lists",
        results="table of posts",
        topic=topic_help,
    )
    relay = add_command(
        "relay",
        _relay_to_kafka,
        source=topic_help,
        to="name of the Kafka topic",
        checkpoint="folder of progress",
    )
    _add_stream_options(relay, "headlines")

    headlines = add_command(
        "headline-job", _run_headline_job, source=source_help, store=store_help
    )
    _add_stream_options(headlines, "headlines")
    headlines.add_argument(
        "--publishers", nargs="+", default=PUBLISHERS, help="sources, in merging order"
    )
    posts = add_command("post-job", _run_post_job, source=source_help, store=store_help)
    _add_stream_options(posts, "posts")
    posts.add_argument(
        "--count-once",
        action="store_true",
        help="add each post once, without compounding",
    )
    for job in (headlines, posts):
        job.add_argument(
            "--checkpoint", help="folder of progress (default: inside the store)"
        )

    for topic_kind, max_files in (("headlines", 1), ("posts", None)):
        archive = add_command(
            f"archive-{topic_kind}",
            _archive,
            source=source_help,
            archive="folder of the topic's archive",
        )
        _add_stream_options(archive, topic_kind, max_files)
        archive.add_argument(
            "--checkpoint", help="folder of progress (default: inside the archive)"
        )
        archive.set_defaults(start_offset=LATEST)

    add_command(
        "rebuild", _rebuild, data=data_help, into="folder for both topics and the store"
    )
    load = add_command("load", _load, topic=topic_help, store=store_help)
    backlog = add_command("backlog", _score_backlog, topic=topic_help, store=store_help)
    backlog.add_argument(
        "--name", required=True, help="a backlog of this name is applied only once"
    )
    for command in (headlines, posts, load, backlog):
        command.add_argument(
            "--stop-words",
            help="table of stop words (default: a built-in English list)",
        )
    expire = add_command("expire", _expire, store=store_help)
    expire.add_argument(
        "--days", type=int, default=30, help="days to keep (default: %(default)s)"
    )
    _add_connector_options(add_command("import", _import, store=store_help), "json")
    _add_connector_options(add_command("export", _export, store=store_help), "json")

    query = add_command("query", _query, data=data_help)
    query.add_argument(
        "name",
        choices=catalog.queries(),
        metavar="NAME",
        help="one of the queries below",
    )
    _add_connector_options(query, None)
    query.epilog = "\n".join(
        f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}"
        for name, query_fn in sorted(catalog.queries().items())
    )
    return parser


def get_max_per_trigger(args: Namespace) -> int | None:
    """Return the maximum Kafka offsets or files per trigger, or None to use the source's default."""
    default = (
        args.default_offsets if args.source.startswith(_KAFKA) else args.default_files
    )
    return default if args.max_per_trigger is None else args.max_per_trigger


def _add_stream_options(
    command: argparse.ArgumentParser, topic_kind: str, max_files: int | None = None
) -> None:
    max_offsets = _OFFSETS_PER_TRIGGER[topic_kind]
    command.set_defaults(default_offsets=max_offsets, default_files=max_files)
    command.add_argument(
        "--trigger",
        default=_DEFAULT_TRIGGERS[topic_kind],
        help=f"an interval or {AVAILABLE_NOW} (default: %(default)s)",
    )
    command.add_argument(
        "--start-offset",
        help="earliest, latest, a folder's first msg_offset or Kafka's JSON offsets "
        "(default: latest for Kafka and for archives, otherwise earliest)",
    )
    command.add_argument(
        "--max-per-trigger",
        type=int,
        help=f"limit on files (default: {max_files or FILES_PER_TRIGGER}) "
        f"or on Kafka offsets (default: {max_offsets or 'none'})",
    )


def _add_connector_options(
    command: argparse.ArgumentParser, default_format: str | None
) -> None:
    command.add_argument(
        "--format",
        default=default_format,
        help="a Spark data source (default: %(default)s)",
    )
    command.add_argument(
        "--path", help="its folder, unless the connector's settings say where"
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError("expected KEY=VALUE")
    return key, value


def _publish_headlines(spark: SparkSession, args: Namespace) -> None:
    """Turn captured pages and API responses into headline messages."""
    pages = read_table(spark, "category_pages", args.pages)
    responses = read_table(spark, "api_responses", args.responses)
    topic = FolderTopic(spark, args.topic)
    publishing.publish_headlines(pages, responses, topic)
    publishing.update_poll_report(topic, TableSet(spark, args.report))


def _publish_posts(spark: SparkSession, args: Namespace) -> None:
    """Turn captured trend lists and search results into scored post messages."""
    trends = read_table(spark, "trend_responses", args.trends)
    results = read_table(spark, "post_results", args.results)
    publishing.publish_posts(trends, results, FolderTopic(spark, args.topic))


def _relay_to_kafka(spark: SparkSession, args: Namespace) -> None:
    """Send the messages of a folder topic on to Kafka."""
    target = KafkaTopic(spark, args.to, get_connector_options(spark, "kafka"))
    _run_stream(
        spark,
        args,
        lambda messages, config: start_kafka_relay(messages, target, config),
    )


def _run_headline_job(spark: SparkSession, args: Namespace) -> None:
    """Corroborate the headline topic, batch by batch, into the store."""
    store = HeadlineStore(spark, args.store)
    rules = CorroborationRules(_load_cleaner(spark, args), tuple(args.publishers))
    _run_stream(
        spark,
        args,
        lambda messages, config: headline_job.start_headline_job(
            messages, store, rules, config
        ),
    )


def _run_post_job(spark: SparkSession, args: Namespace) -> None:
    """Feed the engagement of the post topic into the scores of the store."""
    store = HeadlineStore(spark, args.store)
    cleaner = _load_cleaner(spark, args)
    scoring_mode = post_job.COUNT_ONCE if args.count_once else post_job.COMPOUNDING
    _run_stream(
        spark,
        args,
        lambda messages, config: post_job.start_post_job(
            messages, store, cleaner, config, scoring_mode
        ),
    )


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive a running topic's raw messages, and backfill those from before the start."""
    topic = _open_topic(spark, args)
    archive = TopicArchive(spark, args.archive)
    config = StreamRunConfig(
        args.checkpoint or f"{args.archive}/checkpoint", args.trigger
    )
    query = archive.start(
        topic.stream(args.start_offset, get_max_per_trigger(args), config.checkpoint),
        config,
    )
    with stopping(query):
        await_first_trigger(query)
        archive.backfill(topic.skipped(args.start_offset, config.checkpoint))
        await_all(query)


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the scored store from raw captures, through all stages."""
    rebuild_store(Tables(spark, args.data), args.into)


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load a headline topic into the store without corroboration."""
    messages = FolderTopic(spark, args.topic).read()
    store_upkeep.bulk_load(
        HeadlineStore(spark, args.store), messages, _load_cleaner(spark, args)
    )


def _score_backlog(spark: SparkSession, args: Namespace) -> None:
    """Score the store with a whole post topic in one step."""
    store = HeadlineStore(spark, args.store)
    messages = FolderTopic(spark, args.topic).read()
    store_upkeep.apply_backlog(store, messages, _load_cleaner(spark, args), args.name)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Move old headlines out of the store."""
    store_upkeep.expire(HeadlineStore(spark, args.store), args.days)


def _import(spark: SparkSession, args: Namespace) -> None:
    """Fill a new store from a backup or a document database."""
    connector_options = get_connector_options(spark, args.format)
    documents = store_upkeep.read_documents(
        spark, args.path, args.format, connector_options
    )
    if not HeadlineStore(spark, args.store).seed(documents):
        raise SystemExit(f"Nothing was imported: {args.store} already holds a store")


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write the scored headlines to a new folder, or add them to a document database."""
    _write(HeadlineStore(spark, args.store).read(), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query, and write its result or show the first rows."""
    result = catalog.queries()[args.name](spark, args.data)
    if args.format or args.path:
        _write(result, args)
    else:
        result.show(truncate=60)


def _write(df: DataFrame, args: Namespace) -> None:
    connector = args.format or "parquet"
    writer = df.write.format(connector).options(
        **get_connector_options(df.sparkSession, connector)
    )
    writer.mode("errorifexists" if args.path else "append").save(args.path)


def _run_stream(
    spark: SparkSession,
    args: Namespace,
    start_query: Callable[[DataFrame, StreamRunConfig], StreamingQuery],
) -> None:
    checkpoint = args.checkpoint or f"{args.store}/checkpoints/{args.command}"
    messages = _open_topic(spark, args).stream(
        args.start_offset, get_max_per_trigger(args), checkpoint
    )
    await_all(start_query(messages, StreamRunConfig(checkpoint, args.trigger)))


def _open_topic(spark: SparkSession, args: Namespace) -> FolderTopic | KafkaTopic:
    if args.source.startswith(_KAFKA):
        return KafkaTopic(
            spark,
            args.source.removeprefix(_KAFKA),
            get_connector_options(spark, "kafka"),
        )
    return FolderTopic(spark, args.source)


def _load_cleaner(spark: SparkSession, args: Namespace) -> TextCleaner:
    return read_cleaner(spark, args.stop_words) if args.stop_words else TextCleaner()
