"""Domain constants and input table schemas."""

# The roles that a passage (a "discourse") can play in an argument.
DISCOURSE_TYPES = (
    "Lead",
    "Position",
    "Claim",
    "Evidence",
    "Concluding Statement",
    "Counterclaim",
    "Rebuttal",
)

# Class labels, in result column order (CLASSES) and in classifier head output order (HEAD_CLASSES).
CLASSES = ("Ineffective", "Adequate", "Effective")
HEAD_CLASSES = ("Adequate", "Effective", "Ineffective")
SCORES = tuple(name.lower() for name in CLASSES)

# Discourse table columns, and the label column that labeled tables add.
DISCOURSE_COLUMNS = ("discourse_id", "essay_id", "discourse_text", "discourse_type")
LABEL = "discourse_effectiveness"
# Columns required for scoring. discourse_type is excluded because it is not a model input.
SCORED_COLUMNS = ("essay_id", "discourse_id", "discourse_text")

# File name suffixes for essays and their result files.
ESSAY_SUFFIX = ".txt"
RESULT_SUFFIX = "_sample.csv"

# Separator token between a discourse and its essay in the model input, and the maximum sequence length.
SEPARATOR = "[SEP]"
MAX_LENGTH = 512

SCORE_FIELDS = ", ".join(f"{name} double" for name in SCORES)

_DISCOURSE_FIELDS = "pos bigint, discourse_id string, essay_id string, discourse_text string, discourse_type string"

TABLES = {
    "discourses": _DISCOURSE_FIELDS,
    "rated_discourses": f"{_DISCOURSE_FIELDS}, {LABEL} string",
    "essay_files": "file_name string, modified_at timestamp, content string",
    "template_rows": f"pos bigint, discourse_id string, {SCORE_FIELDS}, remark string",
    "uploads": "upload_id bigint, file_name string, received_at timestamp, content string",
    "submissions": "submission_id bigint, received_at timestamp, body string",
    "result_files": "write_id bigint, run_id bigint, file_name string, written_at timestamp, content string",
    "encoder_outputs": "output_id bigint, hidden_states array<array<float>>, attention_mask array<bigint>",
    "documents": "doc_id bigint, text string",
    "pretrained_files": "file_id bigint, file_name string, content binary",
    "model_tokens": "token_id bigint, piece string, embeddings array<array<float>>",
    # The last three columns are optional; the training jobs write them.
    "model_heads": (
        "fold bigint, weights array<array<float>>, bias array<float>, "
        "classes array<string>, temperature double, blend_weight double"
    ),
}
