"""Command-line interface. Run ``python -m argumark <command> --help`` for usage."""

import argparse
import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from argumark.models.devices import CPU, PROVIDERS, DeviceError
from argumark.models.model import Model
from argumark.models.pretrained import (
    BATCH_SIZE,
    CONFIG_FILE,
    load_model_folder,
    load_pretrained,
)
from argumark.models.store import load_model
from argumark.models.tokenizers import SpecialTokens
from argumark.operators.essays import essays_from_files
from argumark.operators.uploads import DEFAULT_RULES, UploadRules
from argumark.plans import (
    cached,
    corpus,
    essays,
    exports,
    incremental,
    ingest,
    submissions,
    uploads,
)
from argumark.plans.accounting import read_report
from argumark.queries.catalog import QUERIES
from argumark.schemas import (
    CLASSES,
    DISCOURSE_COLUMNS,
    HEAD_CLASSES,
    MAX_LENGTH,
    TABLES,
)
from argumark.session import build_session
from argumark.sources import folders
from argumark.sources.outputs import Output
from argumark.sources.storage import Storage
from argumark.sources.tables import current_paths, read_if_parquet
from argumark.streaming.runner import StreamSettings
from argumark.streaming.submissions import stream_submissions
from argumark.training import segmentation

Arguments = argparse.Namespace

_CLI_OPTIONS = {
    "discourses": {
        "required": True,
        "help": "a discourse CSV, a folder of them, or a Parquet table with pos",
    },
    "csv": {
        "required": True,
        "help": "a discourse CSV, a folder of them, or an uploads table ending in .parquet",
    },
    "rated": {"required": True, "help": "a discourse CSV with human ratings"},
    "essays": {
        "required": True,
        "nargs": "+",
        "help": "folders of <essay_id>.txt files, or a table of essays",
    },
    "segmenters": {"required": True, "help": "the output of segment-essays"},
    "chunks": {"required": True, "help": "the output of split-corpus"},
    "essay-ids": {"nargs": "+", "help": "score only these chunks"},
    "share": {
        "type": int,
        "nargs": 2,
        "default": (1, 1),
        "metavar": ("K", "N"),
        "help": "score the K-th of N shares",
    },
    "rows-per-commit": {
        "type": int,
        "help": "how many new scores a stop can lose (default: 10,000 per task)",
    },
    "cache": {
        "required": True,
        "help": "the folder of a lasting score cache, which any models and jobs may share",
    },
    "template": {"required": True, "help": "the answer sheet to fill, as CSV"},
    "results": {
        "required": True,
        "nargs": "+",
        "help": "<essay_id>_sample.csv files, or folders of them",
    },
    "run-id": {
        "type": int,
        "default": 1,
        "help": "the run that wrote the result files",
    },
    "uploads": {
        "required": True,
        "help": "a folder of .csv files, or an uploads table ending in .parquet",
    },
    "submissions": {
        "required": True,
        "help": "a folder of .json files, or a submissions table ending in .parquet",
    },
    "source": {
        "required": True,
        "help": "the folder in which Parquet files of submissions arrive",
    },
    "output": {"required": True, "help": "the folder to write to"},
    "model": {
        "help": "a folder with config.json, a tokenizer and fold_<k>/, or with model_tokens and model_heads"
    },
    "tokenizer": {
        "help": "in place of --model: a tokenizer.json or a SentencePiece model"
    },
    "checkpoints": {
        "nargs": "+",
        "help": "with --tokenizer: folders that hold encoder.onnx and a head",
    },
    "special-tokens": {
        "nargs": 4,
        "default": SpecialTokens(),
        "metavar": ("PAD", "START", "SEPARATOR", "UNKNOWN"),
        "help": "with --tokenizer: how its vocabulary spells them",
    },
    "classes": {
        "nargs": 3,
        "choices": CLASSES,
        "default": HEAD_CLASSES,
        "help": "with --tokenizer: the heads' order",
    },
    "batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "inputs per call of a pretrained encoder",
    },
    "folds": {
        "type": int,
        "nargs": "+",
        "help": "the checkpoints to blend (default: the first; all in an ensemble)",
    },
    "device": {
        "default": CPU,
        "help": f"where a pretrained encoder runs: {', '.join(PROVIDERS)}, or as in cuda:0",
    },
    "max-length": {
        "type": int,
        "help": f"positions per model input (default: the model's own, or {MAX_LENGTH})",
    },
    "strict": {
        "action": "store_true",
        "help": "fail on a faulty row instead of reporting it",
    },
    "essay-limit": {
        "type": int,
        "default": DEFAULT_RULES.essay_limit,
        "help": "essays allowed per upload",
    },
    "copies": {
        "type": int,
        "default": 1,
        "help": "how often to repeat the rated table",
    },
    "stream-checkpoint": {
        "required": True,
        "help": "the folder in which the stream records its progress",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
    "name": {
        "required": True,
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "data": {"required": True, "help": "a folder of <table>.parquet"},
}
_MODEL_OPTIONS = "model tokenizer checkpoints special-tokens classes batch-size folds max-length device"


def score_corpus(spark: SparkSession, args: Arguments) -> None:
    """Score a corpus and write a single CSV ordered by essay."""
    corpus.score_corpus_files(
        spark,
        args.discourses,
        args.essays,
        _load_model(spark, args),
        args.output,
        strict=args.strict,
    )
    _print_report(spark, args)


def score_ensemble(spark: SparkSession, args: Arguments) -> None:
    """Populate an output template with blended scores from multiple checkpoints."""
    model = _load_model(spark, args, all_folds=True)
    corpus.score_corpus_ensemble_files(
        spark, args.discourses, args.essays, args.template, model, args.output
    )
    _print_report(spark, args)


def score_table(spark: SparkSession, args: Arguments) -> None:
    """Populate an output template by row position and report mismatches with the input table."""
    inputs = args.discourses, args.essays, args.template
    corpus.score_table_files(
        spark, *inputs, _load_model(spark, args), args.output, strict=args.strict
    )
    _print_report(spark, args)


def resume(spark: SparkSession, args: Arguments) -> None:
    """Resume an interrupted run, keeping existing results and scoring only the missing rows."""
    output = Output(spark, args.output)
    discourses, essays = corpus.read_corpus(spark, args.discourses, args.essays, output)
    corpus.quarantine_broken(discourses, output)
    inputs = (
        discourses,
        essays,
        _read_result_files(spark, args),
        _load_model(spark, args),
    )
    incremental.resume_corpus_scoring(
        *inputs, output, rows_per_commit=args.rows_per_commit, cache_path=args.cache
    )
    _print_report(spark, args)


def score_cached(spark: SparkSession, args: Arguments) -> None:
    """Score a corpus, uploads or submissions, running inference only on cache misses."""
    if bool(args.discourses) != bool(args.essays):
        raise ValueError("A corpus needs both --discourses and --essays.")
    model = _load_model(spark, args)
    output = Output(spark, args.output)
    cached.score_through_cache(
        model,
        args.cache,
        output,
        corpus=args.discourses
        and corpus.read_corpus(spark, args.discourses, args.essays, output),
        uploads=args.uploads and _read_uploads(spark, args),
        submissions=args.submissions and _read_submissions(spark, args),
        rules=UploadRules(args.essay_limit),
        inputs_per_commit=args.rows_per_commit,
    )
    _print_report(spark, args)


def import_essays(spark: SparkSession, args: Arguments) -> None:
    """Import flat or sharded folders of essay files into a bucketed table for use with --essays."""
    output = Output(spark, args.output)
    essays.import_essay_files(
        folders.read_essay_files(spark, args.essays, output / "undecodable_essays"),
        output,
    )


def ingest_corpus(spark: SparkSession, args: Arguments) -> None:
    """Load CSV files into a single discourse table and quarantine malformed records."""
    table = read_if_parquet(spark, args.csv)
    ingest.ingest_corpus_csv(
        args.csv if table is None else table,
        Output(spark, args.output),
        strict=args.strict,
    )
    _print_report(spark, args)


def split_corpus(spark: SparkSession, args: Arguments) -> None:
    """Export a corpus as one chunk and one empty template per essay."""
    output = Output(spark, args.output)
    discourses = corpus.read_discourses(
        spark, args.discourses, DISCOURSE_COLUMNS, strict=args.strict
    )
    corpus.quarantine_broken(discourses, output)
    exports.split_corpus_by_essay(discourses, output)
    _print_report(spark, args)


def score_chunks(spark: SparkSession, args: Arguments) -> None:
    """Score exported chunks and write one result file per chunk."""
    output = Output(spark, args.output)
    chunks = exports.select_chunks(
        Output(spark, args.chunks), args.essay_ids, args.share
    )
    essays = corpus.read_essays(chunks, args.essays, output / "undecodable_essays")
    incremental.score_chunks(chunks, essays, _load_model(spark, args), output)
    _print_report(spark, args)


def merge_results(spark: SparkSession, args: Arguments) -> None:
    """Merge a run's per-essay result files into one ordered CSV."""
    incremental.merge_result_files(
        _read_result_files(spark, args), Output(spark, args.output)
    )
    _print_report(spark, args)


def build_load_corpus(spark: SparkSession, args: Arguments) -> None:
    """Build a large unlabelled corpus and a zero-filled output template for load testing."""
    output_paths = f"{args.output}/corpus", f"{args.output}/template"
    exports.build_load_corpus_files(
        spark, args.rated, args.discourses, *output_paths, copies=args.copies
    )


def score_uploads(spark: SparkSession, args: Arguments) -> None:
    """Validate uploaded CSV files and score the accepted ones."""
    model = _load_model(spark, args)
    output = Output(spark, args.output)
    uploads.score_uploads(
        _read_uploads(spark, args), model, output, UploadRules(args.essay_limit)
    )
    _print_report(spark, args)


def score_submissions(spark: SparkSession, args: Arguments) -> None:
    """Score essay submissions from their JSON payloads."""
    model = _load_model(spark, args)
    output = Output(spark, args.output)
    submissions.score_submissions(_read_submissions(spark, args), model, output)
    _print_report(spark, args)


def follow_submissions(spark: SparkSession, args: Arguments) -> None:
    """Score a stream of essay submissions with exactly-once semantics across restarts."""
    model = _load_model(spark, args)
    settings = StreamSettings(args.interval)
    stream_submissions(
        spark, args.source, model, args.output, args.stream_checkpoint, settings
    ).awaitTermination()


def segment_essays(spark: SparkSession, args: Arguments) -> None:
    """Train discourse segmenters on annotated essays, then segment all essays into a CSV for scoring."""
    segmentation.segment_essay_files(spark, args.discourses, args.essays, args.output)


def cut_essays(spark: SparkSession, args: Arguments) -> None:
    """Cut new essays with the models that segment-essays has saved."""
    output = Output(spark, args.output)
    segmenters = segmentation.load_segmenters(Output(spark, args.segmenters))
    files = folders.read_essay_files(spark, args.essays, output / "undecodable_essays")
    segmentation.write_passages(
        segmentation.cut_essays(essays_from_files(files), segmenters), output
    )


def query(spark: SparkSession, args: Arguments) -> None:
    """Run the named job or report over a folder of tables and write the result as Parquet."""
    (Output(spark, args.output) / args.name).replace(
        QUERIES[args.name](spark, args.data)
    )


# Options accepted by each command. A trailing "?" makes the option optional for that command.
_COMMANDS = {
    score_corpus: f"discourses essays output strict {_MODEL_OPTIONS}",
    score_ensemble: f"discourses essays template output {_MODEL_OPTIONS}",
    score_table: f"discourses essays template output strict {_MODEL_OPTIONS}",
    resume: f"discourses essays results run-id output cache? rows-per-commit {_MODEL_OPTIONS}",
    score_cached: f"discourses? essays? uploads? submissions? cache output essay-limit rows-per-commit {_MODEL_OPTIONS}",
    import_essays: "essays output",
    ingest_corpus: "csv output strict",
    split_corpus: "discourses output strict",
    score_chunks: f"chunks essay-ids share essays output {_MODEL_OPTIONS}",
    merge_results: "results run-id output",
    build_load_corpus: "rated discourses copies output",
    score_uploads: f"uploads essay-limit output {_MODEL_OPTIONS}",
    score_submissions: f"submissions output {_MODEL_OPTIONS}",
    follow_submissions: f"source output stream-checkpoint interval {_MODEL_OPTIONS}",
    segment_essays: "discourses essays output",
    cut_essays: "segmenters essays output",
    query: "name data output",
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="argumark", description="Rate the passages of student essays with Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in options.split():
            settings = _CLI_OPTIONS[option.rstrip("?")] | (
                {"required": False} if option.endswith("?") else {}
            )
            subparser.add_argument(f"--{option.rstrip('?')}", **settings)
    args = parser.parse_args(argv)
    if "model" in args and bool(args.model) == bool(
        args.tokenizer and args.checkpoints
    ):
        parser.error("give either --model, or --tokenizer with --checkpoints")
    args.command(build_session(), args)


def _load_model(
    spark: SparkSession, args: Arguments, *, all_folds: bool = False
) -> Model:
    max_length = args.max_length or MAX_LENGTH
    runtime_options = {"batch_size": args.batch_size, "device": args.device}
    if not args.model:
        options = {
            "special": SpecialTokens(*args.special_tokens),
            "classes": args.classes,
            "max_length": max_length,
        }
        model = load_pretrained(
            spark, args.tokenizer, args.checkpoints, **options, **runtime_options
        )
    elif Storage(spark, args.model).exists(f"{args.model}/{CONFIG_FILE}"):
        model = load_model_folder(
            spark, args.model, max_length=args.max_length, **runtime_options
        )
    elif args.device == CPU:
        model = load_model(spark, args.model, max_length=max_length)
    else:
        raise DeviceError("An embedding model runs on the CPU only.")
    if args.folds:
        return model.folds(*args.folds)
    return model if all_folds else model.folds(0)


def _read_result_files(spark: SparkSession, args: Arguments) -> DataFrame:
    report = Output(spark, args.output) / "undecodable_results"
    return folders.read_result_files(
        spark, current_paths(spark, args.results), args.run_id, report
    )


def _read_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.uploads.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLES["uploads"]).parquet(args.uploads)
    return folders.read_upload_files(
        spark, args.uploads, Output(spark, args.output) / "undecodable_uploads"
    )


def _read_submissions(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.submissions.rstrip("/").endswith(".parquet"):
        return spark.read.schema(TABLES["submissions"]).parquet(args.submissions)
    report = Output(spark, args.output) / "undecodable_submissions"
    return folders.read_submission_files(
        spark, args.submissions, f"{args.output}/submission_files", report
    )


def _print_report(spark: SparkSession, args: Arguments) -> None:
    print(json.dumps(read_report(Output(spark, args.output))))
