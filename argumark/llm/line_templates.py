"""Dropping boilerplate lines by the templates of a fixed-depth parse tree, with built-in functions alone.

The tree is that of He et al., 2017, "Drain: An Online Log Parsing Approach with Fixed Depth Tree". Tokens that are
plainly values are masked; the first level then branches on a line's token count, and the next on its leading tokens.
Within a leaf, a line joins a template that it is similar enough to, and the fields in which they differ become
variable.

A leaf grows with the corpus, so its lines are compared within *cells*: a cell has the lines of a leaf that agree in
one short run of tokens. With one run more than a line may have variable fields, the lines of a template share the cell
of a run that is constant.

A quick search settles most lines, by finding them a recurring template that has an earlier text. It deals a large cell
into parts, tries twelve runs of a long line, and grows templates greedily. All other lines then meet all of their
partners in an exact similarity join, and every template that they could form with them is tried if need be. So the
quick search only saves work: it has no say in which lines are dropped or survive.

Lines are parsed once and kept as hashes. Those whose leaf or cell is rare are left where they are read, and every
count is aggregated before its shuffle. The texts are shuffled once, to meet the numbers of their dropped lines.
"""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_join,
    array_prepend,
    array_size,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    min_by,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from argumark.llm.expressions import let, split_words
from argumark.llm.prefilter import build_bloom_filter
from argumark.llm.rows import pack, row_key, unpack, whole_text
from argumark.llm.similar_lines import find_similar_lines, ranked_lines
from argumark.llm.template_search import fitting, search_templates
from argumark.operators.ordering import top_per_group
from argumark.operators.staging import with_columns_computed_once
from argumark.session import materialize_parquet

WILDCARD = "<*>"

# A token with a digit, an address or a link is a value.
_VARIABLE_TOKEN_PATTERN = r"(?<!\S)(?=\S*?(?:[0-9@]|://))\S+"
# A line without any of these characters has no value, and no white space but spaces.
_SPECIAL_CHAR_PATTERN = r"[0-9@/\x09-\x0D]"
_FAST_SEARCH_RUNS = 12
_TOKENS_PER_RUN = 3
# A larger cell is dealt into parts of about this many different lines.
_PART_SHAPES = 48
_TEMPLATE_TYPE = "struct<fields array<smallint>, texts array<bigint>>"


@dataclass(frozen=True)
class _ParseTreeConfig:
    min_docs: int
    leading_tokens: int
    similarity: float

    def least_constant(self, fields: Column) -> Column:
        """In how many of its ``fields`` a line must agree with a template."""
        share = Fraction(self.similarity).limit_denominator()
        return ceil(size(fields).cast("long") * share.numerator / share.denominator)

    def room(self, fields: Column) -> Column:
        """How many of a line's ``fields`` may be variable."""
        return size(fields) - self.least_constant(fields)

    def n_runs(self, fields: Column) -> Column:
        """So many runs that one of them has no variable field."""
        return self.room(fields) + 1

    def recurs(self, texts: Column) -> Column:
        return size(texts) >= self.min_docs


def drop_recurring_lines(
    docs: DataFrame,
    min_docs: int = 5,
    leading_tokens: int = 2,
    similarity: float = 0.7,
    max_loss: float = 0.5,
) -> DataFrame:
    """Drop from ``text`` the lines whose template occurs in ``min_docs`` or more different texts.

    Lines end at LF, and tokens at ASCII white space. The lines of a template agree in at least the share ``similarity``
    of their tokens. Texts with the same tokens in the same lines, repeated rows among them, count as one, so copying
    alone drops nothing.

    A text that would lose more than the share ``max_loss`` of its characters keeps the lines whose templates it is the
    first to have: by the smallest ``doc_id`` of its copies, with null ids last. So an article with many edited copies
    survives once. With 0 every template survives once, and with 1 none does.

    Adds ``n_lines``, ``n_dropped`` and ``dropped``, with each dropped line's ``line_no`` (from 0) and ``template``.
    Of the templates found, that with the most wildcards is shown; a tie goes to the one whose wildcards come first.
    The other lines stay as they are, blank ones always. Lines that have no letter outside their values are compared
    unmasked. A null text stays null and has no lines. Ids may be null or repeated, and lines of any length count.
    """
    tree = _ParseTreeConfig(min_docs, leading_tokens, similarity)
    lines = materialize_parquet(_parse_lines(docs, tree), "lines")
    leaves = materialize_parquet(
        lines.groupBy("leaf").count().filter(col("count") >= min_docs).select("leaf"),
        "leaves",
    )
    lines = build_bloom_filter(leaves, "leaf").likely(lines)
    drop = struct(
        "line_no", "variable", (col("text_id") == col("first_text")).alias("is_first")
    )
    drops = (
        lines.join(_find_recurring_shapes(lines, tree).hint("merge"), "shape")
        .groupBy("key")
        .agg(sort_array(collect_set(drop)).alias("drops"))
    )
    return _remove_flagged_lines(
        pack(docs, key=row_key()).join(drops.hint("merge"), "key", "left"), max_loss
    )


def _tokens(line: Column) -> Column:
    def of_masked(masked: Column) -> Column:
        return split_words(when(masked.rlike(r"\p{L}"), masked).otherwise(line))

    return let(regexp_replace(line, _VARIABLE_TOKEN_PATTERN, WILDCARD), of_masked)


def _parse_lines(docs: DataFrame, tree: _ParseTreeConfig) -> DataFrame:
    """Each line with a token, as hashes of its ``leaf``, of its masked tokens (its ``shape``) and of each ``field``."""

    def parsed(line: Column, line_no: Column) -> Column:
        def hashed(tokens: Column, unmasked: Column) -> Column:
            return struct(
                line_no.alias("line_no"),
                xxhash64(unmasked).alias("wording"),
                xxhash64(size(tokens), F.slice(tokens, 1, tree.leading_tokens)).alias(
                    "leaf"
                ),
                xxhash64(tokens).alias("shape"),
                transform(
                    tokens, lambda token: shiftright(F.hash(token), 16).cast("short")
                ).alias("fields"),
            )

        special = let(_tokens(line), lambda tokens: hashed(tokens, split_words(line)))
        return when(line.rlike(_SPECIAL_CHAR_PATTERN), special).otherwise(
            let(split_words(line, " "), lambda own: hashed(own, own))
        )

    lines = F.filter(
        transform(split(whole_text(), "\n"), parsed),
        lambda line: size(line["fields"]) > 0,
    )
    return (
        with_columns_computed_once(
            docs.select(row_key().alias("key"), "doc_id", "text"), lines=lines
        )
        .select("key", "doc_id", xxhash64("lines.wording").alias("text_id"), "lines")
        .select("key", "doc_id", "text_id", inline("lines"))
        .drop("wording")
    )


def _find_recurring_shapes(lines: DataFrame, tree: _ParseTreeConfig) -> DataFrame:
    """Each ``shape`` with a recurring template, the places of its ``variable`` fields, and its ``first_text``."""
    quick_runs = least(tree.n_runs(col("fields")), lit(_FAST_SEARCH_RUNS))
    in_cells = _explode_cells(lines, quick_runs, tree)
    cells = materialize_parquet(_find_frequent_cells(in_cells, tree), "line-cells")
    long_shapes = materialize_parquet(_find_long_shapes(lines, tree), "long-lines")
    likely = build_bloom_filter(cells, "cell").likely(in_cells).drop("cell")
    shapes = materialize_parquet(
        _aggregate_shapes(
            likely.unionByName(build_bloom_filter(long_shapes, "shape").likely(lines)),
            tree,
        ),
        "line-shapes",
    )
    members = build_bloom_filter(cells.filter("varies"), "cell").likely(
        _explode_cells(shapes, quick_runs, tree)
    )
    sizes = materialize_parquet(_compute_cell_sizes(members, tree), "line-cell-sizes")
    repeated = shapes.filter(tree.recurs(col("texts"))).select(
        "shape", "first", _empty_positions().alias("variable")
    )
    matches = _merge_best_matches(
        repeated, _match_within_partitions(_partition_cells(members, sizes), tree)
    )
    matches = _refine_with_exact_search(
        matches,
        materialize_parquet(
            _find_candidate_shapes(shapes, members, sizes, long_shapes),
            "comparable-lines",
        ),
        tree,
    )
    return matches.select("shape", "variable", col("first.text_id").alias("first_text"))


def _empty_positions() -> Column:
    return array().cast("array<int>")


def _merge_best_matches(matches: DataFrame, more: DataFrame) -> DataFrame:
    """Of two tables of ``shape, first, variable``, each shape's earliest ``first`` and most general template."""
    most_general = min_by("variable", struct(-size("variable"), "variable")).alias(
        "variable"
    )
    best = (
        matches.unionByName(more)
        .groupBy("shape")
        .agg(F.min("first").alias("first"), most_general)
    )
    return materialize_parquet(best, "line-matches")


def _find_frequent_cells(in_cells: DataFrame, tree: _ParseTreeConfig) -> DataFrame:
    """Each ``cell`` with enough lines for a template, and whether their wording ``varies``."""
    counts = count("*").alias("n_lines"), (F.min("shape") != F.max("shape")).alias(
        "varies"
    )
    return in_cells.groupBy("cell").agg(*counts).filter(col("n_lines") >= tree.min_docs)


def _find_long_shapes(lines: DataFrame, tree: _ParseTreeConfig) -> DataFrame:
    """Each ``shape`` that has more runs than the quick search tries, and shares one with enough other lines."""
    n_runs = tree.n_runs(col("fields"))
    in_cells = _explode_cells(
        lines.filter(n_runs > _FAST_SEARCH_RUNS), n_runs, tree
    ).select("cell", "shape")
    frequent = (
        in_cells.groupBy("cell")
        .count()
        .filter(col("count") >= tree.min_docs)
        .select("cell")
    )
    in_cells = materialize_parquet(
        build_bloom_filter(
            materialize_parquet(frequent, "long-line-runs"), "cell"
        ).likely(in_cells),
        "long-line-members",
    )
    cells = materialize_parquet(
        _find_frequent_cells(in_cells, tree).filter("varies"), "long-line-cells"
    )
    return (
        in_cells.join(cells.hint("merge"), "cell", "left_semi")
        .select("shape")
        .distinct()
    )


def _explode_cells(
    lines: DataFrame, n_runs: Column, tree: _ParseTreeConfig
) -> DataFrame:
    """A row for each ``cell`` of each line. The runs are spread evenly over the tokens after the leading ones."""
    fields = col("fields")
    n_free = greatest(size(fields) - tree.leading_tokens, lit(0))

    def cell(run: Column) -> Column:
        start, end = (floor(no * n_free / col("n_runs")) for no in (run, run + 1))
        tokens = F.slice(
            fields,
            tree.leading_tokens + start + 1,
            least(end - start, lit(_TOKENS_PER_RUN)),
        )
        return xxhash64("leaf", run, tokens)

    cells = transform(sequence(lit(0), col("n_runs") - 1), cell)
    return (
        lines.withColumn("n_runs", n_runs)
        .withColumn("cell", explode(cells))
        .drop("n_runs")
    )


def _aggregate_shapes(lines: DataFrame, tree: _ParseTreeConfig) -> DataFrame:
    """Each different line with the rank of its ``first`` text, and as many of its ``texts`` as a template needs."""
    shape = "shape", "leaf", "fields"
    rank = struct(col("doc_id").isNull().alias("has_no_id"), "doc_id", "text_id")
    holders = lines.groupBy(*shape, "text_id").agg(F.min("doc_id").alias("doc_id"))
    earliest = top_per_group(holders, ["shape"], [rank], tree.min_docs, "place")
    return earliest.groupBy(*shape).agg(
        F.min(rank).alias("first"), collect_list("text_id").alias("texts")
    )


def _compute_cell_sizes(members: DataFrame, tree: _ParseTreeConfig) -> DataFrame:
    """Each ``cell`` that could hold a template, with its ``earliest`` shape and its ``n_parts``."""
    earliest = min_by("shape", struct("first", "shape")).alias("earliest")
    return (
        members.groupBy("cell")
        .agg(
            count("*").alias("n_shapes"),
            F.sum(size("texts")).alias("n_texts"),
            earliest,
        )
        .filter((col("n_shapes") > 1) & (col("n_texts") >= tree.min_docs))
        .select(
            "cell", "earliest", ceil(col("n_shapes") / _PART_SHAPES).alias("n_parts")
        )
    )


def _partition_cells(members: DataFrame, sizes: DataFrame) -> DataFrame:
    """The ``lines`` of each part of each cell, the most repeated first. The cell's earliest line is in all parts.

    Parts find a common template at a linear cost, but never rule one out: ``_completed`` decides exactly about each
    line that they do not settle.
    """
    draw = xxhash64("cell", "shape")
    n_parts = col("n_parts")
    parts = when(col("shape") == col("earliest"), sequence(lit(0), n_parts - 1))
    line = struct(
        -size("texts"), draw, struct("shape", "fields", "texts", "first").alias("line")
    )
    return (
        members.join(sizes.hint("merge"), "cell")
        .withColumn("part", explode(parts.otherwise(array(pmod(draw, n_parts)))))
        .groupBy(xxhash64("cell", "part"))
        .agg(sort_array(collect_list(line))["line"].alias("lines"))
    )


def _match_within_partitions(parts: DataFrame, tree: _ParseTreeConfig) -> DataFrame:
    """``shape, first, variable`` for the lines that fit a recurring template of their part.

    ``first`` is the earliest of the lines for which the template has room along with this one.
    """
    lines = col("lines")
    templates = col("templates")

    def with_first(match: Column, own: Column) -> Column:
        def earlier(first: Column, other: Column) -> Column:
            together = size(array_union(match["variable"], other["variable"])) <= col(
                "room"
            )
            return when((other["first"] < first) & together, other["first"]).otherwise(
                first
            )

        return match.withField("first", aggregate(own, match["first"], earlier))

    def matches(template: Column) -> Column:
        def match(line: Column) -> Column:
            places = sequence(lit(0), size(line["fields"]) - 1)
            variable = F.filter(
                places,
                lambda no: ~template["fields"][no].eqNullSafe(line["fields"][no]),
            )
            return struct(
                line["shape"].alias("shape"),
                line["first"].alias("first"),
                variable.alias("variable"),
            )

        own = transform(
            F.filter(lines, lambda line: _matches_template(line, template, tree)), match
        )
        return let(own, lambda own: transform(own, lambda one: with_first(one, own)))

    judged = with_columns_computed_once(
        parts,
        templates=_mine_recurring_templates(lines, tree),
        room=tree.room(lines[0]["fields"]),
    )
    return judged.select(inline(flatten(transform(templates, matches))))


def _find_candidate_shapes(
    shapes: DataFrame, members: DataFrame, sizes: DataFrame, long_shapes: DataFrame
) -> DataFrame:
    """The shapes that could share a template with others. Those of split cells and the long ones are ``parted``."""
    in_cells = members.join(sizes.hint("merge"), "cell").select(
        "shape", (col("n_parts") > 1).alias("parted")
    )
    flags = in_cells.unionByName(long_shapes.withColumn("parted", lit(True)))
    return shapes.join(
        flags.groupBy("shape").agg(F.max("parted").alias("parted")).hint("merge"),
        "shape",
    )


def _refine_with_exact_search(
    matches: DataFrame, comparable: DataFrame, tree: _ParseTreeConfig
) -> DataFrame:
    """``matches`` after every unsettled line of ``comparable`` has been searched exactly, among all of its partners.

    Lines with the same core fit one another. They are settled first, as cells, so that their pairs are never listed.
    """
    if comparable.isEmpty():
        return matches
    comparable = comparable.withColumn(
        "least", tree.least_constant(col("fields")).cast("int")
    )
    ranked = materialize_parquet(
        ranked_lines(comparable, tree.min_docs), "ranked-lines"
    )
    by_core = _get_unresolved_lines(ranked.filter("parted"), matches).withColumnRenamed(
        "core", "cell"
    )
    matches = _merge_best_matches(
        matches,
        _match_within_partitions(
            _partition_cells(
                by_core,
                materialize_parquet(_compute_cell_sizes(by_core, tree), "line-cores"),
            ),
            tree,
        ),
    )
    starts = materialize_parquet(
        _get_unresolved_lines(ranked, matches), "unsettled-lines"
    )
    partners = materialize_parquet(
        find_similar_lines(starts, ranked).select(
            "start", "shape", "first", "texts", "differ"
        ),
        "line-partners",
    )
    return _merge_best_matches(matches, _find_exact_matches(starts, partners, tree))


def _get_unresolved_lines(lines: DataFrame, matches: DataFrame) -> DataFrame:
    """The lines that have no template, or seem to be the first of theirs; these have its ``variable`` places."""
    found = matches.select("shape", "variable", col("first").alias("found")).hint(
        "merge"
    )
    return (
        lines.join(found, "shape", "left")
        .filter(coalesce("found", "first") == col("first"))
        .drop("found")
    )


def _find_exact_matches(
    starts: DataFrame, partners: DataFrame, tree: _ParseTreeConfig
) -> DataFrame:
    """``shape, first, variable`` that tell of each start whether it has a template, and one with an earlier text.

    Partners learn of the templates that they fit and have not met in a part.
    """

    def searches(
        lines: DataFrame, variable: Column, needs_earlier: bool = False
    ) -> DataFrame:
        return lines.select(
            col("shape").alias("start"),
            lit(needs_earlier).alias("needs_earlier"),
            tree.room(col("fields")).alias("room"),
            variable.alias("variable"),
            col("texts").alias("holders"),
            col("first").alias("earliest"),
        )

    variable = col("variable")
    needs_earlier = col("needs_earlier")
    for_any = searches(starts.filter(variable.isNull()), _empty_positions())
    for_earlier = searches(starts, _empty_positions(), needs_earlier=True)
    found = search_templates(for_any.unionByName(for_earlier), partners, tree.min_docs)
    known = searches(starts.filter(col("parted") & variable.isNotNull()), variable)
    own = fitting(
        partners.join(
            known.unionByName(found.filter(~needs_earlier)).hint("merge"), "start"
        )
    )
    later = found.filter(needs_earlier).select("start", "earliest", _empty_positions())
    return own.select("shape", "first", "variable").union(later)


def _mine_recurring_templates(lines: Column, tree: _ParseTreeConfig) -> Column:
    """Read ``lines`` in order. One that fits no template yet starts its own, which counts if enough others join it.

    A template has null in its variable fields. It stops changing once it recurs, so that it cannot wear away.
    """

    def join(template: Column, line: Column) -> Column:
        fields = zip_with(
            template["fields"],
            line["fields"],
            lambda own, other: when(own == other, own),
        )
        wider = struct(
            fields.alias("fields"),
            array_union(template["texts"], line["texts"]).alias("texts"),
        )
        return when(
            ~tree.recurs(template["texts"]) & _matches_template(line, template, tree),
            wider,
        ).otherwise(template)

    def read(templates: Column, line: Column) -> Column:
        own = aggregate(
            lines, struct(line["fields"], line["texts"]).cast(_TEMPLATE_TYPE), join
        )
        new = F.filter(array(own), lambda template: tree.recurs(template["texts"]))
        is_taken = exists(
            templates, lambda template: _matches_template(line, template, tree)
        )
        return when(is_taken, templates).otherwise(concat(templates, new))

    return aggregate(lines, array().cast(f"array<{_TEMPLATE_TYPE}>"), read)


def _matches_template(line: Column, template: Column, tree: _ParseTreeConfig) -> Column:
    def agrees(fields: Column) -> Column:
        constant = F.filter(template["fields"], lambda field, no: field == fields[no])
        return size(constant) >= tree.least_constant(fields)

    return let(line["fields"], agrees)


def _remove_flagged_lines(packed: DataFrame, max_loss: float) -> DataFrame:
    text = col("row.text").cast("string")
    lines = col("lines")
    drops = col("drops")
    loss = aggregate(
        drops, lit(0), lambda so_far, drop: so_far + length(lines[drop["line_no"]])
    )
    later = when(
        loss > max_loss * length(text), F.filter(drops, lambda drop: ~drop["is_first"])
    )
    rows = packed.withColumn("lines", split(text, "\n")).withColumn(
        "drops", coalesce(later, drops, array())
    )
    before = array_prepend(drops["line_no"], -1)
    after = array_append(drops["line_no"], size(lines))
    kept = zip_with(
        before,
        after,
        lambda last, following: F.slice(lines, last + 2, following - last - 1),
    )

    def described(drop: Column) -> Column:
        def shown(token: Column, no: Column) -> Column:
            return when(array_contains(drop["variable"], no), WILDCARD).otherwise(token)

        template = array_join(transform(_tokens(lines[drop["line_no"]]), shown), " ")
        return struct(drop["line_no"].alias("line_no"), template.alias("template"))

    return unpack(
        rows,
        text=array_join(flatten(kept), "\n"),
        n_lines=coalesce(array_size(lines), lit(0)).cast("long"),
        n_dropped=size(drops).cast("long"),
        dropped=transform(drops, described),
    )
