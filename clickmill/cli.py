"""The command line: one subcommand per job that is run on a schedule or by hand."""

import argparse
import dataclasses
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from clickmill.days import EPOCH, latest_day
from clickmill.operators import cleaning, matrix, sampling, training_sample
from clickmill.operators.vocabulary import Vocabulary
from clickmill.plans import (
    backtest,
    calibration,
    daily_model,
    export,
    handover,
    matrix_embeddings,
    model_files,
    reports,
    text_inputs,
    warehouse,
    wide_model,
)
from clickmill.plans.market_run import STAGES, MarketPipeline
from clickmill.session import build_session
from clickmill.sources import storage
from clickmill.sources.database import read_database_table
from clickmill.sources.tables import read_table, write_table
from clickmill.sources.text_files import read_lines
from clickmill.streaming.attribution import AttributionStream
from clickmill.streaming.landing import read_landing_stream
from clickmill.streaming.market import CandidateScoringStream
from clickmill.streaming.scoring import ClickScoringStream
from clickmill.streaming.state_log import StateChangeLogStream

Arguments = argparse.Namespace


def _read_app_table(
    spark: SparkSession, args: Arguments, name: str, dump: str | None
) -> DataFrame:
    if dump is None:
        return read_table(spark, args.tables, name)
    return text_inputs.read_dump(read_lines(spark, dump), name, args.output)


def _read_app_tables(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return _read_app_table(spark, args, "app_catalog", args.app_dump), _read_app_table(
        spark, args, "app_ranks", args.rank_dump
    )


def _input_paths(args: Arguments, *names: str) -> dict[str, str]:
    return {
        name: getattr(args, name)
        for name in (*names, "app_dump", "rank_dump")
        if getattr(args, name)
    }


def _read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, folder).withColumnRenamed("line_no", "line_id")


def _open_warehouse(spark: SparkSession, args: Arguments) -> warehouse.Warehouse:
    return warehouse.Warehouse(spark, args.warehouse, namespace=args.namespace)


def _settings(args: Arguments):
    names = (field.name for field in dataclasses.fields(args.settings))
    return dataclasses.replace(
        args.settings, **{name: getattr(args, name) for name in names}
    )


def nightly(spark: SparkSession, args: Arguments) -> None:
    """Refresh the warehouse from the raw logs."""
    logs = warehouse.Logs.read(spark, args.tables)
    if args.app_database:
        connection = storage.read_required_json_document(spark, args.app_database)
        logs = dataclasses.replace(
            logs, catalog=read_database_table(spark, connection, args.app_table)
        )
    _open_warehouse(spark, args).run_night(
        logs,
        args.day or latest_day(logs.clicks),
        skip=args.skip,
        resume=args.resume,
        negative_chance=args.negative_chance,
    )


def merge_night(spark: SparkSession, args: Arguments) -> None:
    """Bring the attributed clicks forward, reading only the hours that the index of click ids names."""
    clicks, callbacks = (
        read_table(spark, args.tables, name) for name in ("click_log", "callback_log")
    )
    _open_warehouse(spark, args).merge_night(
        clicks, callbacks, args.day or latest_day(clicks), indexed=True
    )


def stream_attribution(spark: SparkSession, args: Arguments) -> None:
    """Attribute the clicks and callbacks that have landed, and then spread the ids that have turned hot."""
    job = AttributionStream(spark, args.output)
    logs = read_landing_stream(spark, args.clicks, "click_log"), read_landing_stream(
        spark, args.callbacks, "callback_log"
    )
    job.start(*logs).awaitTermination()
    storage.report_metrics(spark, args.output, "newly_spread", job.spread_hot_ids())


def stream_state_log(spark: SparkSession, args: Arguments) -> None:
    """Log how the daily counts that have landed change the moving average per device and bundle."""
    counts = read_landing_stream(spark, args.counts, "device_bundle_counts")
    StateChangeLogStream(spark, args.output).start(counts).awaitTermination()


def wide_train(spark: SparkSession, args: Arguments) -> None:
    """Train and save the wide model from the warehouse's count tables and sample."""
    stored = _open_warehouse(spark, args)
    models = wide_model.WideModels(
        spark, args.models, _input_paths(args, "tables", "warehouse", "namespace")
    )
    vocabulary = Vocabulary.build(stored.read_counts(), stored.apps.read())
    vectors = wide_model.training_set(
        stored.sample.read(),
        *_read_app_tables(spark, args),
        vocabulary,
        args.first_day,
        args.exclude_app,
    )
    fit = models.tune if args.tune else models.train
    stamp = storage.get_minute_timestamp()
    fit(vectors, vocabulary, stamp, _settings(args))
    models.publish(stamp, *_read_app_tables(spark, args))


def wide_publish(spark: SparkSession, args: Arguments) -> None:
    """Save a new edition of a wide model's pipeline, with the app categories and ranks as they are now."""
    models = wide_model.WideModels(spark, args.models)
    models.publish(args.stamp or models.latest_stamp(), *_read_app_tables(spark, args))


def wide_score(spark: SparkSession, args: Arguments) -> None:
    """Score a day's clicks with a saved wide model."""
    clicks = read_table(spark, args.tables, "click_log")
    models = wide_model.WideModels(spark, args.models)
    day = args.day or latest_day(clicks)
    state = _open_warehouse(spark, args).state.read([day])
    models.score_day(
        args.stamp or models.latest_stamp(),
        day,
        clicks,
        state,
        *_read_app_tables(spark, args),
    )


def market_run(spark: SparkSession, args: Arguments) -> None:
    """Take one country from the raw click dump to a trained model."""
    dump = read_lines(spark, args.dump) if args.start_at == STAGES[0] else None
    MarketPipeline(spark, args.output, args.country).run(
        dump,
        *_read_app_tables(spark, args),
        start_at=args.start_at,
        model_id=args.model_id,
        settings=_settings(args),
        inputs=_input_paths(args, "dump", "tables"),
        cleaned=args.cleaned,
        dictionaries=args.dictionaries,
    )


def market_backtest(spark: SparkSession, args: Arguments) -> None:
    """Train on each day of a country's cleaned file, and score the next."""
    clicks = text_inputs.read_market_file(read_lines(spark, args.file), args.output)
    inputs = _input_paths(args, "file", "tables")
    backtest.run_backtest(
        clicks,
        *_read_app_tables(spark, args),
        args.output,
        args.model_id,
        _settings(args),
        inputs,
    )


def hand_over(spark: SparkSession, args: Arguments) -> None:
    """Write a market run's daily feature files, and its lookups and statistics as JSON."""
    MarketPipeline(spark, args.run, args.country).hand_over(
        *_read_app_tables(spark, args), args.output
    )


def write_dictionaries(spark: SparkSession, args: Arguments) -> None:
    """Write a market run's dictionaries and device log as single-line JSON files."""
    MarketPipeline(spark, args.run, args.country).write_dictionaries(args.output)


def make_candidates(spark: SparkSession, args: Arguments) -> None:
    """Write the rows to score for a day, from the clicks that a market run stored."""
    clicks = MarketPipeline(spark, args.run, args.country).output("clicks")
    handover.export_candidates(
        clicks, args.country, args.day or latest_day(clicks), args.output
    )


def score(spark: SparkSession, args: Arguments) -> None:
    """Score candidate lines with the lookups and a model of a market run."""
    lookups = MarketPipeline(spark, args.run, args.country).lookups.load()
    daily_model.score_candidates(
        read_lines(spark, args.candidates), lookups, args.model, args.output
    )


def stream_scores(spark: SparkSession, args: Arguments) -> None:
    """Score the candidate lines that have landed, with the lookups and the saved pipeline of a market run."""
    lookups = MarketPipeline(spark, args.run, args.country).lookups.load()
    job = CandidateScoringStream(
        spark, args.output, lookups, daily_model.load_pipeline(args.model)
    )
    job.start(
        read_landing_stream(spark, args.candidates, "candidate_lines")
    ).awaitTermination()


def stream_wide_scores(spark: SparkSession, args: Arguments) -> None:
    """Score the clicks that have landed, with a published wide model and the warehouse's latest state."""
    models = wide_model.WideModels(spark, args.models)
    pipeline = models.load_pipeline(args.stamp or models.latest_stamp())
    job = ClickScoringStream(
        spark, args.output, pipeline, _open_warehouse(spark, args).state
    )
    job.start(read_landing_stream(spark, args.clicks, "click_log")).awaitTermination()


def calibrate(spark: SparkSession, args: Arguments) -> None:
    """Turn the scores of a prediction log into probabilities, by curves that are fitted on it and saved."""
    predictions = read_table(spark, args.predictions, "prediction_log")
    if not args.saved:
        calibration.save_curves(predictions, args.curves)
    write_table(
        calibration.apply_curves(predictions, args.curves), f"{args.output}/calibrated"
    )


def encode(spark: SparkSession, args: Arguments) -> None:
    """Turn a folder of daily feature files into sparse training and test files."""
    encoded = model_files.encode_feature_files(_read_text_files(spark, args.files))
    model_files.write_training_files(encoded, args.output, _settings(args))
    model_files.write_test_files(encoded, args.output, _settings(args))


def train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a daily model on sparse files, testing it on those of the latest day."""
    rows = model_files.read_sparse_files(
        _read_text_files(spark, args.files), args.models, args.first_slot
    )
    fit = daily_model.train_with_history if args.patience else daily_model.train
    fit = daily_model.train_with_best_rounds if args.select_rounds else fit
    fit(
        rows,
        "line_id",
        args.models,
        args.model_id,
        _settings(args),
        _input_paths(args, "files"),
    )


def evaluate(spark: SparkSession, args: Arguments) -> None:
    """Measure a saved daily model on the latest day of sparse files, without training."""
    rows = model_files.read_sparse_files(
        _read_text_files(spark, args.files), args.output, args.first_slot
    )
    daily_model.evaluate_saved(
        args.model, sampling.filter_split(rows, "test"), args.output
    )


def profile(spark: SparkSession, args: Arguments) -> None:
    """Append a profile of every field of the raw click dump to a CSV report."""
    reports.write_export_profile(read_lines(spark, args.dump), args.output)


def market_profile(spark: SparkSession, args: Arguments) -> None:
    """Append a profile of every field of a country's cleaned file to a CSV report."""
    clicks = text_inputs.read_market_file(read_lines(spark, args.file), args.output)
    reports.write_market_profile(clicks, f"{args.output}/profile")


def app_report(spark: SparkSession, args: Arguments) -> None:
    """Append the apps per platform and category, and a profile of the app table, to a CSV report."""
    reports.write_catalog_report(
        _read_app_table(spark, args, "app_catalog", args.app_dump),
        f"{args.output}/profile",
    )


def shard(spark: SparkSession, args: Arguments) -> None:
    """Cut a text dump into numbered files of equal length."""
    export.write_shards(read_lines(spark, args.dump), args.output, args.lines)


def embed_pairs(spark: SparkSession, args: Arguments) -> None:
    """Learn an embedding of a labelled CSV matrix that separates its classes by angle."""
    lines = read_lines(spark, args.matrix)
    matrix_embeddings.embed_by_pairs(
        lines, args.output, args.ratio, args.width, _settings(args)
    )


def embed_variational(spark: SparkSession, args: Arguments) -> None:
    """Learn a variational autoencoder on a labelled CSV matrix and store its latent vectors."""
    lines = read_lines(spark, args.matrix)
    matrix_embeddings.embed_variational(
        lines, args.output, args.ratio, args.width, _settings(args)
    )


def variational_losses(spark: SparkSession, args: Arguments) -> None:
    """Train a variational autoencoder on a CSV matrix, and store the two terms of each epoch's loss."""
    lines = read_lines(spark, args.matrix)
    matrix_embeddings.record_vae_losses(
        lines, args.output, args.ratio, args.width, _settings(args)
    )


def build_parser() -> argparse.ArgumentParser:
    """The parser of all subcommands. Locations are positional, and every setting is an option."""
    parser = argparse.ArgumentParser(
        prog="clickmill", description=__doc__, fromfile_prefix_chars="@"
    )
    commands = parser.add_subparsers(required=True, metavar="job")

    def add(job, locations: str, settings=None) -> argparse.ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job, settings=settings, app_dump=None, rank_dump=None)
        for location in locations.split():
            command.add_argument(
                location,
                help="a folder, or catalog:NAMESPACE" if location == "tables" else None,
            )
        if "warehouse" in locations:
            command.add_argument(
                "--namespace",
                help="keep the warehouse in named tables of this catalog namespace",
            )
        elif "tables" in locations and "output" in locations:
            command.add_argument(
                "--app-dump",
                help="a text dump to read in place of the table app_catalog",
            )
            command.add_argument(
                "--rank-dump",
                help="a text dump to read in place of the table app_ranks",
            )
        for field in dataclasses.fields(settings) if settings else ():
            option = "--" + field.name.replace("_", "-")
            default = getattr(settings, field.name)
            reading = (
                {"action": argparse.BooleanOptionalAction}
                if field.type is bool
                else {"type": field.type}
            )
            command.add_argument(
                option, **reading, default=default, help="default: %(default)s"
            )
        return command

    day = {
        "type": date.fromisoformat,
        "help": "YYYY-MM-DD; default: the latest day with clicks",
    }

    command = add(nightly, "tables warehouse")
    command.add_argument("--day", **day)
    command.add_argument("--skip", nargs="+", default=[], choices=warehouse.STEPS)
    command.add_argument(
        "--resume",
        action="store_true",
        help="leave out the steps that already finished",
    )
    command.add_argument(
        "--negative-chance", type=float, default=training_sample.NEGATIVE_SAMPLE_RATE
    )
    command.add_argument(
        "--app-database",
        help="a JSON file of JDBC options, to load the apps from a database",
    )
    command.add_argument("--app-table", default="app")

    add(merge_night, "tables warehouse").add_argument("--day", **day)
    add(stream_attribution, "clicks callbacks output")
    add(stream_state_log, "counts output")

    command = add(wide_train, "tables warehouse models", wide_model.DEEP_TREES)
    command.add_argument("--first-day", type=date.fromisoformat, default=EPOCH)
    command.add_argument("--exclude-app", nargs="+", default=[])
    command.add_argument(
        "--tune", action="store_true", help="search depth and leaf weight first"
    )

    scoring = add(wide_score, "tables warehouse models")
    publishing = add(wide_publish, "tables models")
    scoring.add_argument("--day", **day)
    for command in (
        scoring,
        publishing,
        add(stream_wide_scores, "clicks warehouse models output"),
    ):
        command.add_argument("--stamp", help="default: that of the newest model")

    command = add(market_run, "dump tables output", daily_model.STUMPS)
    command.add_argument("--country", default=cleaning.COUNTRY)
    command.add_argument("--start-at", choices=STAGES, default=STAGES[0])
    command.add_argument("--model-id", default="stumps")
    command.add_argument(
        "--cleaned",
        action="store_true",
        help="the dump is a country's cleaned 15-field file",
    )
    command.add_argument(
        "--dictionaries",
        help="a folder of single-line JSON files to take the device log from",
    )

    add(market_backtest, "file tables output", daily_model.LIGHT_STUMPS).add_argument(
        "--model-id", default="stumps"
    )
    add(hand_over, "run tables output").add_argument(
        "--country", default=cleaning.COUNTRY
    )
    add(write_dictionaries, "run output").add_argument(
        "--country", default=cleaning.COUNTRY
    )

    command = add(make_candidates, "run output")
    command.add_argument("--country", default=cleaning.COUNTRY)
    command.add_argument("--day", **day)

    add(score, "candidates run model output").add_argument(
        "--country", default=cleaning.COUNTRY
    )
    add(stream_scores, "candidates run model output").add_argument(
        "--country", default=cleaning.COUNTRY
    )
    command = add(calibrate, "predictions curves output")
    command.add_argument(
        "--saved",
        action="store_true",
        help="use the curves that are there, without fitting",
    )
    add(encode, "files output", model_files.DEFAULT_SETTINGS)

    command = add(train, "files models", daily_model.STUMPS)
    command.add_argument("--model-id", default="stumps")
    command.add_argument("--first-slot", type=int, choices=(0, 1), default=0)
    command.add_argument(
        "--select-rounds",
        action="store_true",
        help="choose the rounds by cross-validation",
    )

    add(evaluate, "files model output").add_argument(
        "--first-slot", type=int, choices=(0, 1), default=0
    )
    add(profile, "dump output")
    add(market_profile, "file output")
    add(app_report, "tables output")
    add(shard, "dump output").add_argument(
        "--lines", type=int, default=export.LINES_PER_SHARD
    )

    for job, settings, ratio in (
        (embed_pairs, matrix_embeddings.PAIR_TRAINING_CONFIG, 0.5),
        (embed_variational, matrix_embeddings.VAE_TRAINING_CONFIG, 1.0),
        (variational_losses, matrix_embeddings.LOSS_HISTORY_TRAINING_CONFIG, 1.0),
    ):
        command = add(job, "matrix output", settings)
        command.add_argument(
            "--ratio",
            type=float,
            default=ratio,
            help="embedding size over feature count",
        )
        command.add_argument(
            "--width", type=int, default=matrix.WIDTH, help="the number of features"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job that the arguments name."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("clickmill").setLevel(logging.INFO)
    args.job(SparkSession.getActiveSession() or build_session(), args)
