"""Give job postings a seniority level, asking a costly service as seldom as possible."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from askonce.catalog import jobs
from askonce.plans.enrichment.backfill import Backfill
from askonce.schemas import TABLE_SCHEMAS
from askonce.seniority import open_cache
from askonce.session import get_session
from askonce.settings import Settings, build_service_from_settings, load_settings
from askonce.sources.bucket import Bucket
from askonce.sources.cache_store import CacheStore
from askonce.streaming.bucket_files import FileEnrichment
from askonce.streaming.feed import start_feed_enrichment


def stream(_: argparse.Namespace, settings: Settings) -> None:
    """Enrich the posting feed that the settings name, resuming where the last run stopped."""
    start_feed_enrichment(get_session(), settings).awaitTermination()


def watch(arguments: argparse.Namespace, settings: Settings) -> None:
    """Enrich the JSON-lines files that land in a bucket."""
    cache = _cache(arguments, settings)
    service = build_service_from_settings(settings)
    job = FileEnrichment(
        cache, service, arguments.output, settings["stores"]["fold_keys"]
    )
    files = arguments.files_per_poll
    pacing = {"maxFilesPerTrigger": str(files)} if files else {}
    bucket = Bucket(get_session(), arguments.input, pacing=pacing)
    job.start(bucket, settings["stream"]["poll"]).awaitTermination()


def backfill(arguments: argparse.Namespace, settings: Settings) -> None:
    """Enrich a Parquet archive of postings in one batch."""
    cache = _cache(arguments, settings)
    service = build_service_from_settings(settings)
    job = Backfill(cache, service, arguments.output, settings["stores"]["fold_keys"])
    postings = (
        get_session().read.schema(TABLE_SCHEMAS["postings"]).parquet(arguments.input)
    )
    job.run(postings, arguments.name, arguments.installments)


def compact(arguments: argparse.Namespace, settings: Settings) -> None:
    """Restore a cache's latest-value table from its log, so that probes read less."""
    _cache(arguments, settings).compact()


def run(arguments: argparse.Namespace, _: Settings) -> None:
    """Run one ready-made job over the tables in a folder."""
    result = jobs()[arguments.job](get_session(), arguments.data_dir)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()


def catalog(_: argparse.Namespace, __: Settings) -> None:
    """List the ready-made jobs."""
    for name, job in jobs().items():
        print(f"{name:28}{_get_doc_summary(job)}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        settings = load_settings(arguments.settings)
    except (OSError, ValueError) as error:
        parser.error(f"cannot use the settings: {error}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("askonce").setLevel(
        logging.WARNING if arguments.quiet else logging.INFO
    )
    arguments.command(arguments, settings)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="askonce", description=__doc__)
    parser.add_argument(
        "--settings", help="a TOML file that changes the bundled defaults"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="do not log each batch's requests"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *folders: str) -> argparse.ArgumentParser:
        summary = _get_doc_summary(command)
        subparser = commands.add_parser(
            command.__name__, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        for name in folders:
            subparser.add_argument(
                f"--{name}", required=True, help=f"where the {name} is kept"
            )
        return subparser

    add(stream)
    add(watch, "input", "cache", "output").add_argument(
        "--files-per-poll", type=int, help="leave further files for the next poll"
    )
    batch = add(backfill, "input", "cache", "output")
    batch.add_argument(
        "--name",
        required=True,
        help="a name new to this cache; repeating it finishes that run",
    )
    batch.add_argument(
        "--installments",
        type=int,
        default=1,
        help="save the answers in this many steps",
    )
    add(compact, "cache")
    add(catalog)
    runner = add(run)
    runner.add_argument(
        "job", choices=jobs(), metavar="JOB", help="a name from the catalog"
    )
    runner.add_argument("data_dir", help="the folder that holds <table>.parquet")
    runner.add_argument(
        "--output", help="a new folder for the result; by default it is shown"
    )
    return parser


def _cache(arguments: argparse.Namespace, settings: Settings) -> CacheStore:
    return open_cache(
        get_session(), arguments.cache, settings["stores"]["compact_after"]
    )


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]
