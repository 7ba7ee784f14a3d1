"""Run a job from the command line: ``python -m churnlens COMMAND --help`` lists its options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from churnlens import queries, tables
from churnlens.functions.scoring import DEFAULT_BANDS, SeverityBands
from churnlens.functions.times import as_utc, utc_now
from churnlens.models.embedding import (
    STAND_IN_EMBEDDER,
    EmbeddingModel,
    HashedWords,
    SentenceModel,
)
from churnlens.models.language import (
    STAND_IN_ADVISER,
    STAND_IN_OUTREACH,
    ChatEndpoint,
    LanguageModel,
)
from churnlens.operators.follow_up import LOGIN_INACTIVITY_THRESHOLD
from churnlens.operators.inference import CallLimits
from churnlens.plans import (
    alerts,
    customers,
    dashboard,
    delivery,
    drafting,
    imports,
    knowledge,
    predictions,
    reviews,
)
from churnlens.plans.full_run import run_once
from churnlens.plans.recovery import recover_from_outage
from churnlens.session import build_session
from churnlens.sources.database import Database
from churnlens.sources.files import read_path
from churnlens.sources.store import Store
from churnlens.sources.topics import KafkaTopic, stream_files
from churnlens.streaming import detection, events, upkeep
from churnlens.streaming.full_run import detect_and_answer
from churnlens.streaming.running import LIVE, StreamOptions, await_all
from churnlens.tables import Table

STUB_MODEL = "stand-in"
PASSWORD_ENV_VAR = "CHURNLENS_DATABASE_PASSWORD"
TABLES = {
    table.name: table
    for table in reversed(vars(tables).values())
    if isinstance(table, Table)
}


def _path_option(description: str, required: bool = True) -> dict:
    return {
        "required": required,
        "metavar": "PATH",
        "help": f"Parquet file or folder of {description}",
    }


def _time(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


# Option groups shared between commands. Each maps a flag to its ``add_argument`` keyword arguments.
STORE_OPTIONS = {
    "--store": {"required": True, "help": "folder of the tables that the job keeps"},
    "--origin": {
        "help": "folder of NAME.parquet exports that tables not yet in the store start from"
    },
}
AS_OF_OPTIONS = {
    "--as-of": {"type": _time, "help": "ISO time that the job takes as now"}
}
BAND_OPTIONS = {
    "--critical-from": {
        "type": int,
        "default": DEFAULT_BANDS.critical,
        "help": "lowest critical risk score",
    },
    "--high-from": {
        "type": int,
        "default": DEFAULT_BANDS.high,
        "help": "lowest high risk score",
    },
}
KAFKA_OPTIONS = {
    "--brokers": {
        "help": "Kafka bootstrap servers, to use a topic in place of a folder"
    },
    "--topic": {"default": "customer-events"},
}
TRIGGER_OPTIONS = {
    "--trigger-seconds": {"type": float, "default": LIVE.trigger_seconds},
    "--once": {"action": "store_true", "help": "handle what has arrived, then stop"},
    "--state-partitions": {
        "type": int,
        "help": "fixed by the first run; defaults to the shuffle partitions",
    },
}
MESSAGE_STREAM_OPTIONS = {
    "--source": _path_option("raw messages, unless --brokers is given", required=False),
    **KAFKA_OPTIONS,
    **TRIGGER_OPTIONS,
}
EMBEDDER_OPTIONS = {
    "--embedder": {
        "default": SentenceModel.name,
        "help": f"sentence-transformers model, MODULE:OBJECT or {STUB_MODEL}",
    },
    "--dimension": {"type": int, "default": STAND_IN_EMBEDDER.dimension},
}
MODEL_OPTIONS = {
    "--outreach-model": {
        "help": f"answers mild alerts: NAME@URL, MODULE:OBJECT or {STUB_MODEL}"
    },
    "--outreach-key-variable": {"help": "environment variable that holds its API key"},
    "--adviser-model": {
        "help": f"answers severe alerts: NAME@URL, MODULE:OBJECT or {STUB_MODEL}"
    },
    "--adviser-key-variable": {"help": "environment variable that holds its API key"},
    "--max-concurrent-calls": {"type": int},
    "--calls-per-task": {"type": int, "default": 1},
    "--pause-seconds": {"type": float, "default": 0.0},
    "--use-stored-vectors": {
        "action": "store_true",
        "help": "the stored vectors come from --embedder",
    },
    **EMBEDDER_OPTIONS,
}
CONNECTION_OPTIONS = {
    "--url": {"required": True, "help": "JDBC address"},
    "--user": {"help": f"its password is read from {PASSWORD_ENV_VAR}"},
    "--connections": {"type": int, "default": Database.connections},
}
DATABASE_OPTIONS = {**CONNECTION_OPTIONS, "--database-table": {"required": True}}
TABLE_OPTIONS = {
    "--table": {"required": True, "choices": sorted(TABLES), "metavar": "NAME"}
}
OUTPUT_OPTIONS = {
    "--output": {
        "help": "new Parquet folder for the result; without it the first rows are shown"
    }
}


class Run:
    """Builds the objects that jobs need from a command's parsed options."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace) -> None:
        self.spark = spark
        self.options = options
        self.as_of = getattr(options, "as_of", None) or utc_now()
        self.store = (
            Store(spark, options.store, options.origin) if "store" in options else None
        )

    def read(self, path: str | None, table: Table) -> DataFrame:
        return (
            table.empty(self.spark)
            if path is None
            else read_path(self.spark, path, table)
        )

    def bands(self) -> SeverityBands:
        return SeverityBands(self.options.critical_from, self.options.high_from)

    def topic(self) -> KafkaTopic | None:
        return (
            KafkaTopic(self.options.brokers, self.options.topic)
            if getattr(self.options, "brokers", None)
            else None
        )

    def database(self) -> Database:
        options = self.options
        credentials = (
            {"user": options.user, "password": os.environ.get(PASSWORD_ENV_VAR, "")}
            if options.user
            else {}
        )
        return Database(self.spark, options.url, credentials, options.connections)

    def embedder(self) -> EmbeddingModel:
        model_spec = self.options.embedder
        dimension = self.options.dimension
        if model_spec == STUB_MODEL:
            return HashedWords(dimension)
        return (
            pkgutil.resolve_name(model_spec)
            if ":" in model_spec
            else SentenceModel(model_spec, dimension)
        )

    def drafters(self) -> list[drafting.Drafter]:
        options, drafters = self.options, []
        limits = CallLimits(
            options.max_concurrent_calls, options.calls_per_task, options.pause_seconds
        )
        if options.outreach_model:
            model = _resolve_language_model(
                options.outreach_model, options.outreach_key_variable, STAND_IN_OUTREACH
            )
            drafters.append(drafting.OutreachDrafter(model, limits))
        if options.adviser_model:
            model = _resolve_language_model(
                options.adviser_model, options.adviser_key_variable, STAND_IN_ADVISER
            )
            documents = self.store.read(tables.KNOWLEDGE_BASE)
            drafters.append(
                drafting.RecommendationDrafter(
                    model,
                    self.embedder(),
                    documents,
                    limits,
                    options.use_stored_vectors,
                )
            )
        if not drafters:
            raise SystemExit("name an --outreach-model, an --adviser-model or both")
        return drafters

    def follow(self, table: Table, job: Callable, **job_kwargs) -> None:
        """Run a streaming job on the configured source and block until it terminates or fails."""
        options = self.options
        if topic := self.topic():
            stream_df = topic.stream(self.spark)
        elif options.source:
            stream_df = stream_files(self.spark, options.source, table)
        else:
            raise SystemExit("name a --source or --brokers")
        stream_options = StreamOptions(
            None if options.once else options.trigger_seconds, options.state_partitions
        )
        await_all(job(stream_df, stream_options, store=self.store, **job_kwargs))

    def deliver(self, result: DataFrame) -> None:
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(truncate=60)


COMMANDS: dict[str, tuple[Callable[[Run], None], dict]] = {}


def command(*option_groups: dict) -> Callable:
    """Register a function as a subcommand of the same name, with the given option groups."""

    def register(handler: Callable[[Run], None]) -> Callable[[Run], None]:
        options = {
            flag: kwargs for group in option_groups for flag, kwargs in group.items()
        }
        COMMANDS[handler.__name__.replace("_", "-")] = (handler, options)
        return handler

    return register


def _resolve_language_model(
    model_spec: str, api_key_env_var: str | None, stub_model: LanguageModel
) -> LanguageModel:
    name, _, url = model_spec.partition("@")
    if url:
        return ChatEndpoint(url, name, api_key_env_var)
    return stub_model if model_spec == STUB_MODEL else pkgutil.resolve_name(model_spec)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    module_infos = pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    modules = (
        importlib.import_module(module_info.name) for module_info in module_infos
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


@command(
    {
        "name": {"choices": sorted(discover_queries()), "metavar": "NAME"},
        "--data": {"required": True},
    },
    OUTPUT_OPTIONS,
)
def query(run: Run) -> None:
    """Run a predefined query against a directory of exported tables."""
    run.deliver(discover_queries()[run.options.name](run.spark, run.options.data))


@command(STORE_OPTIONS, TABLE_OPTIONS, OUTPUT_OPTIONS)
def export(run: Run) -> None:
    """Show or export the current snapshot of a stored table."""
    run.deliver(run.store.read(TABLES[run.options.table]))


@command(STORE_OPTIONS, TABLE_OPTIONS)
def compact(run: Run) -> None:
    """Compact a table's incremental writes into a single snapshot."""
    run.store.compact(TABLES[run.options.table])


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    {"--customers": _path_option("account records", required=False)},
)
def setup(run: Run) -> None:
    """Create any missing tables and optionally load a customer list."""
    customers_df = (
        run.read(run.options.customers, tables.CUSTOMER_FEED)
        if run.options.customers
        else None
    )
    customers.set_up_store(run.store, customers_df, run.as_of)


@command(STORE_OPTIONS, DATABASE_OPTIONS, TABLE_OPTIONS)
def import_table(run: Run) -> None:
    """Import a database table into the store using parallel JDBC reads."""
    imports.import_table(
        run.store, run.database(), run.options.database_table, TABLES[run.options.table]
    )


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    CONNECTION_OPTIONS,
    {
        "--actions": _path_option("review actions", required=False),
        "--requests": _path_option("intervention requests", required=False),
        "--alerts-table": {"default": tables.ALERTS.name},
        "--interventions-table": {"default": tables.INTERVENTIONS.name},
    },
)
def write_back(run: Run) -> None:
    """Apply review actions and requests, then write all changed alerts and interventions back to the database."""
    options = run.options
    changes = run.read(options.actions, tables.REVIEW_ACTIONS), run.read(
        options.requests, tables.INTERVENTION_REQUESTS
    )
    table_names = options.alerts_table, options.interventions_table
    imports.write_back(run.store, run.database(), *changes, run.as_of, *table_names)


@command(STORE_OPTIONS, AS_OF_OPTIONS, {"--feed": _path_option("account records")})
def load_customers(run: Run) -> None:
    """Merge account changes into the customers table."""
    customers.load_customers(
        run.store, run.read(run.options.feed, tables.CUSTOMER_FEED), run.as_of
    )


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    KAFKA_OPTIONS,
    {
        "--events": _path_option("events"),
        "--reports": _path_option("delivery reports", required=False),
        "--load": {
            "help": "a name for these events, under which a rerun stores nothing twice"
        },
    },
)
def publish(run: Run) -> None:
    """Publish events as JSON messages and buffer failed sends for retry."""
    events_df = run.read(run.options.events, tables.CUSTOMER_EVENTS)
    reports = run.read(run.options.reports, tables.DELIVERY_REPORTS)
    delivery.publish_events(
        run.store,
        events_df,
        reports,
        run.as_of,
        topic=run.topic(),
        load=run.options.load,
    )


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    KAFKA_OPTIONS,
    {"--reports": _path_option("delivery reports")},
)
def drain_buffer(run: Run) -> None:
    """Resend buffered events and update the retry buffer with the delivery results."""
    reports = run.read(run.options.reports, tables.DELIVERY_REPORTS)
    delivery.drain_buffer(run.store, reports, run.as_of, topic=run.topic())


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    BAND_OPTIONS,
    KAFKA_OPTIONS,
    {
        "--reports": _path_option("delivery reports"),
        "--since": {"type": _time, "help": "the topic is complete from then on"},
    },
)
def recover(run: Run) -> None:
    """Resend buffered events after an outage and reconcile the alerts that were computed without them."""
    reports = run.read(run.options.reports, tables.DELIVERY_REPORTS)
    recover_from_outage(
        run.store, reports, run.as_of, run.topic(), run.options.since, bands=run.bands()
    )


@command(
    STORE_OPTIONS, AS_OF_OPTIONS, BAND_OPTIONS, {"--events": _path_option("events")}
)
def backfill(run: Run) -> None:
    """Backfill alerts by running the risk rules over historical events."""
    events_df = run.read(run.options.events, tables.CUSTOMER_EVENTS)
    alerts.backfill_alerts(run.store, events_df, run.as_of, bands=run.bands())


@command(STORE_OPTIONS, AS_OF_OPTIONS, {"--requests": _path_option("alert requests")})
def create_alerts(run: Run) -> None:
    """Create alerts requested by external systems."""
    alerts.create_alerts(
        run.store, run.read(run.options.requests, tables.ALERT_REQUESTS), run.as_of
    )


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    EMBEDDER_OPTIONS,
    {
        "--corpus": _path_option("doc_id and text"),
        "--category": {"default": "product_doc"},
    },
)
def seed_knowledge(run: Run) -> None:
    """Embed and insert corpus documents that are not yet in the knowledge base."""
    corpus = run.read(run.options.corpus, tables.DOCUMENTS)
    knowledge.seed_knowledge(
        run.store, corpus, run.options.category, run.embedder(), run.as_of
    )


@command(STORE_OPTIONS, AS_OF_OPTIONS, EMBEDDER_OPTIONS)
def feed_back(run: Run) -> None:
    """Add completed interventions to the knowledge base as past cases."""
    knowledge.add_outcomes_as_past_cases(run.store, run.embedder(), run.as_of)


@command(STORE_OPTIONS, EMBEDDER_OPTIONS)
def reembed(run: Run) -> None:
    """Recompute all knowledge base embeddings after a model change."""
    knowledge.reembed_knowledge(run.store, run.embedder())


@command(STORE_OPTIONS, {"--dimension": EMBEDDER_OPTIONS["--dimension"]})
def build_index(run: Run) -> None:
    """Build the approximate nearest neighbour (ANN) search index."""
    knowledge.build_search_index(run.store, run.options.dimension)


@command(
    STORE_OPTIONS,
    OUTPUT_OPTIONS,
    {
        "--requests": _path_option("search requests"),
        "--dimension": EMBEDDER_OPTIONS["--dimension"],
    },
)
def search(run: Run) -> None:
    """Query the document index for the approximate nearest neighbours of each search request."""
    requests = run.read(run.options.requests, tables.SEARCH_REQUESTS).withColumnRenamed(
        "search_id", "id"
    )
    run.deliver(
        knowledge.search_index(run.store, requests, dimension=run.options.dimension)
    )


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    MODEL_OPTIONS,
    {"--budget": {"type": int, "help": "answer only this many per model, by priority"}},
)
def respond(run: Run) -> None:
    """Draft check-ins for mild alerts, recommendations for urgent alerts, or both."""
    drafting.respond_to_alerts(run.store, run.drafters(), run.as_of, run.options.budget)


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    BAND_OPTIONS,
    MODEL_OPTIONS,
    {"--messages": _path_option("raw messages")},
)
def run_all(run: Run) -> None:
    """Run the end-to-end batch pipeline from raw messages to alerts and interventions."""
    messages = run.read(run.options.messages, tables.EVENT_MESSAGES)
    run_once(run.store, messages, run.drafters(), run.as_of, bands=run.bands())


@command(
    STORE_OPTIONS, AS_OF_OPTIONS, {"--requests": _path_option("intervention requests")}
)
def create_interventions(run: Run) -> None:
    """Queue externally drafted interventions for review."""
    reviews.create_interventions(
        run.store,
        run.read(run.options.requests, tables.INTERVENTION_REQUESTS),
        run.as_of,
    )


@command(
    STORE_OPTIONS,
    AS_OF_OPTIONS,
    {
        "--events": _path_option("events"),
        "--pause-hours": {
            "type": float,
            "default": LOGIN_INACTIVITY_THRESHOLD / timedelta(hours=1),
        },
    },
)
def escalate(run: Run) -> None:
    """Raise high-severity alerts for customers who ignored automated outreach, hit an error and stopped logging in."""
    events_df = run.read(run.options.events, tables.CUSTOMER_EVENTS)
    alerts.escalate_unanswered(
        run.store, events_df, run.as_of, timedelta(hours=run.options.pause_hours)
    )


@command(STORE_OPTIONS, OUTPUT_OPTIONS, {"--events": _path_option("events")})
def measure_reengagement(run: Run) -> None:
    """Compare logins before and after each approved intervention."""
    run.deliver(
        reviews.measure_reengagement(
            run.store, run.read(run.options.events, tables.CUSTOMER_EVENTS)
        )
    )


@command(STORE_OPTIONS, {"--actions": _path_option("review actions")})
def apply_reviews(run: Run) -> None:
    """Apply approvals, rejections, edits, outcomes and resolutions."""
    reviews.apply_review_actions(
        run.store, run.read(run.options.actions, tables.REVIEW_ACTIONS)
    )


@command(STORE_OPTIONS)
def refresh_dashboard(run: Run) -> None:
    """Publish the dashboard metrics, top alerts and review queue, and print the output directory."""
    print(dashboard.refresh_dashboard(run.store).root)


@command(
    STORE_OPTIONS,
    OUTPUT_OPTIONS,
    {
        "--cutoff": {"type": _time, "required": True},
        "--train": {"action": "store_true"},
    },
)
def predict_retention(run: Run) -> None:
    """Predict retention for interventions since a cutoff, using the saved model or a newly trained one."""
    job = (
        predictions.train_retention_model
        if run.options.train
        else predictions.score_retention
    )
    run.deliver(
        job(run.store, run.options.cutoff).select("id", "outcome", "p_retained")
    )


@command(
    STORE_OPTIONS,
    OUTPUT_OPTIONS,
    {
        "--events": _path_option("events"),
        "--cutoff": {"type": _time, "required": True},
        "--train": {"action": "store_true"},
    },
)
def predict_silence(run: Run) -> None:
    """Predict which customers will stop logging in after a cutoff, using the saved model or a newly trained one."""
    job = (
        predictions.train_silence_model
        if run.options.train
        else predictions.score_silence
    )
    events_df = run.read(run.options.events, tables.CUSTOMER_EVENTS)
    run.deliver(
        job(run.store, events_df, run.options.cutoff).select(
            "customer_id", "prior_logins", "p_silent"
        )
    )


@command(
    STORE_OPTIONS,
    MESSAGE_STREAM_OPTIONS,
    BAND_OPTIONS,
    {"--announce": {"action": "store_true", "help": "log new ids in raised_alerts"}},
)
def stream_alerts(run: Run) -> None:
    """Apply the risk rules to the raw message stream and continuously update the alerts table."""
    run.follow(
        tables.EVENT_MESSAGES,
        detection.detect_alerts,
        bands=run.bands(),
        announce=run.options.announce,
    )


@command(STORE_OPTIONS, MESSAGE_STREAM_OPTIONS, BAND_OPTIONS, MODEL_OPTIONS)
def stream_all(run: Run) -> None:
    """Run streaming alert detection and response drafting in one application."""
    run.follow(
        tables.EVENT_MESSAGES,
        detect_and_answer,
        drafters=run.drafters(),
        bands=run.bands(),
    )


@command(STORE_OPTIONS, MESSAGE_STREAM_OPTIONS)
def stream_archive(run: Run) -> None:
    """Archive raw messages to a log partitioned by month."""
    run.follow(tables.EVENT_MESSAGES, events.archive_messages)


@command(STORE_OPTIONS, MESSAGE_STREAM_OPTIONS)
def stream_unique_events(run: Run) -> None:
    """Deduplicate the event stream and store each event once."""
    run.follow(tables.EVENT_MESSAGES, events.remove_copies)


@command(STORE_OPTIONS, MESSAGE_STREAM_OPTIONS)
def stream_urgent_events(run: Run) -> None:
    """Store critical errors and overdue severe tickets as they arrive."""
    run.follow(tables.EVENT_MESSAGES, events.push_urgent_events)


@command(STORE_OPTIONS, TRIGGER_OPTIONS, {"--source": _path_option("events")})
def stream_silences(run: Run) -> None:
    """Emit a signal whenever a customer has been inactive for a week."""
    run.follow(tables.CUSTOMER_EVENTS, events.signal_silences)


@command(STORE_OPTIONS, TRIGGER_OPTIONS, {"--source": _path_option("account records")})
def stream_customers(run: Run) -> None:
    """Continuously update the customers table from the account feed."""
    run.follow(tables.CUSTOMER_FEED, upkeep.follow_customer_feed)


@command(STORE_OPTIONS, TRIGGER_OPTIONS, {"--source": _path_option("review actions")})
def stream_reviews(run: Run) -> None:
    """Continuously apply review actions to the interventions table."""
    run.follow(tables.REVIEW_ACTIONS, upkeep.follow_review_actions)


@command(
    STORE_OPTIONS,
    TRIGGER_OPTIONS,
    MODEL_OPTIONS,
    {"--source": _path_option("alerts, usually STORE/raised_alerts")},
)
def stream_responses(run: Run) -> None:
    """Draft responses to alerts as they arrive."""
    run.follow(tables.ALERTS, upkeep.answer_new_alerts, drafters=run.drafters())


@command(
    STORE_OPTIONS,
    TRIGGER_OPTIONS,
    {"--source": _path_option("alerts, each appearing once")},
)
def stream_figures(run: Run) -> None:
    """Maintain running totals of open alerts and revenue at risk."""
    run.follow(tables.ALERTS, upkeep.track_open_alerts)


@command(
    STORE_OPTIONS,
    TRIGGER_OPTIONS,
    DATABASE_OPTIONS,
    {"--source": _path_option("alerts")},
)
def stream_to_database(run: Run) -> None:
    """Continuously upsert alerts into a relational database."""
    run.follow(
        tables.ALERTS,
        upkeep.deliver_alerts,
        database=run.database(),
        table_name=run.options.database_table,
    )


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="churnlens", description="Find customers at risk and act on it."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(function=handler)
        for flag, kwargs in options.items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("churnlens").setLevel(logging.INFO)
    options.function(Run(spark or build_session(), options))
