"""Normalize chat records with different layouts into a common list of turns.

A record's fingerprint is a hash of its nested field paths and selects the declared layout used to
parse it. Paths have the form ``messages[].author.role``.
Records are processed using only built-in Spark functions.
"""

import hashlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.evaluation import with_pushdown_barrier

_TURNS_TYPE = "array<struct<role: string, text: string>>"


def _extract_string(value: Column, path: str) -> Column:
    return F.coalesce(F.try_variant_get(value, f"$.{path}", "string"), F.lit(""))


def _map_lookup(key: Column, table: Mapping[str, str]) -> Column:
    entries = F.create_map(*map(F.lit, chain(*table.items()))).cast(
        "map<string, string>"
    )
    return F.try_element_at(entries, key)


@dataclass(frozen=True)
class Turn:
    """A fixed-role turn whose text joins the non-empty values at ``paths`` with a blank line."""

    role: str
    paths: tuple[str, ...]
    skip_if_empty: bool = False

    def read(self, record: Column) -> Column:
        texts = F.array_remove(
            F.array(*(_extract_string(record, path) for path in self.paths)), ""
        )
        turn = F.struct(
            F.lit(self.role).alias("role"), F.array_join(texts, "\n\n").alias("text")
        )
        turns = F.array(turn)
        return F.filter(turns, lambda x: x.text != "") if self.skip_if_empty else turns


@dataclass(frozen=True)
class TurnList:
    """An array field with one turn per element. Roles not mapped in ``renamed`` are unchanged."""

    array: str
    role: str
    text: str
    renamed: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> tuple[str, ...]:
        return f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"

    def read(self, record: Column) -> Column:
        def parse_turn(element: Column) -> Column:
            raw_role = _extract_string(element, self.role)
            role = F.coalesce(_map_lookup(raw_role, self.renamed), raw_role)
            return F.struct(
                role.alias("role"), _extract_string(element, self.text).alias("text")
            )

        return F.transform(
            F.try_variant_get(record, f"$.{self.array}", "array<variant>"), parse_turn
        )


@dataclass(frozen=True)
class Layout:
    """A chat format whose ``parts`` yield turns in order. Only ``optional`` paths may be missing."""

    name: str
    parts: tuple[Turn | TurnList, ...]
    optional: tuple[str, ...] = ("system",)

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}

    def fingerprints(self) -> list[str]:
        sizes = range(len(self.optional) + 1)
        optional_subsets = chain.from_iterable(
            combinations(self.optional, size) for size in sizes
        )
        return [_fingerprint(self.paths - set(omitted)) for omitted in optional_subsets]


_SYSTEM_TURN = Turn("system", ("system",), skip_if_empty=True)
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _prompt_response_layout(
    name: str, prompt_paths: tuple[str, ...], response_path: str
) -> Layout:
    parts = (
        _SYSTEM_TURN,
        Turn("user", prompt_paths),
        Turn("assistant", (response_path,)),
    )
    return Layout(name, parts, optional=("system", *prompt_paths[1:]))


LAYOUTS = (
    Layout("messages", (_SYSTEM_TURN, TurnList("messages", "role", "content"))),
    Layout(
        "authored_messages",
        (_SYSTEM_TURN, TurnList("messages", "author.role", "body.text")),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnList("conversations", "from", "value", _ROLE_ALIASES)),
    ),
    _prompt_response_layout("prompt_completion", ("prompt",), "completion"),
    _prompt_response_layout("prompt_response", ("prompt",), "response"),
    _prompt_response_layout("instruction_output", ("instruction", "input"), "output"),
    _prompt_response_layout(
        "instruction_response", ("instruction", "context"), "response"
    ),
    _prompt_response_layout("question_answer", ("question",), "answer"),
)


def _fingerprint(paths: Iterable[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _with_paths(records: DataFrame, max_depth: int) -> DataFrame:
    """Add a sorted ``paths`` column by traversing the ``value`` variant breadth-first."""
    children_expr = """flatten(transform(level, node -> coalesce(
        transform(map_entries(try_variant_get(node.value, '$', 'map<string, variant>')),
            entry -> struct(concat_ws('.', node.path, entry.key) AS path, entry.value AS value)),
        transform(try_variant_get(node.value, '$', 'array<variant>'),
            element -> struct(concat_ws('', node.path, '[]') AS path, element AS value)),
        array())))"""
    root_expr = "array(struct(CAST(NULL AS STRING) AS path, value))"
    df = records.withColumns(
        {"level": F.expr(root_expr), "paths": F.array().cast("array<string>")}
    )
    for _ in range(max_depth):
        df = df.withColumn("level", with_pushdown_barrier(F.expr(children_expr)))
        df = df.withColumn("paths", F.array_union("paths", "level.path"))
    return df.withColumn("paths", F.sort_array("paths")).drop("level")


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse each JSON ``record`` into ``paths``, ``fingerprint``, ``layout`` and ``turns``.

    The fingerprint covers only paths that some layout reads, so IDs and other metadata do not
    affect it. Records that are null, are invalid JSON, match no layout or mix two get a null layout
    and null turns; group them by ``paths`` to find undeclared layouts. A null role or text becomes
    an empty string. Rows are parsed independently; ``conv_id`` is kept and other columns ignored.
    """
    layout_names = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"{layout.name} and {layout_names[fingerprint]} have the same fields"
                )
    known_paths = sorted({path for layout in layouts for path in layout.paths})
    max_depth = 1 + max(path.count(".") + path.count("[]") for path in known_paths)

    parsed = records.select(
        "conv_id", with_pushdown_barrier(F.try_parse_json("record")).alias("value")
    )
    matched_paths = F.sort_array(F.array_intersect("paths", F.lit(known_paths)))
    with_layout = (
        _with_paths(parsed, max_depth)
        .withColumn("fingerprint", F.sha2(F.array_join(matched_paths, "\n"), 256))
        .withColumn(
            "layout",
            with_pushdown_barrier(_map_lookup(F.col("fingerprint"), layout_names)),
        )
    )
    turns = F.when(F.col("layout").isNull(), F.lit(None).cast(_TURNS_TYPE))
    for layout in layouts:
        parts = [part.read(F.col("value")) for part in layout.parts]
        turns = turns.when(F.col("layout") == layout.name, F.concat(*parts))
    return with_layout.select(
        "conv_id", "paths", "fingerprint", "layout", turns.alias("turns")
    )


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate ``turn``, ``role`` and ``text`` rows into one ``turns`` array per ``conv_id``.

    A null role or text becomes an empty string. Turns are sorted by number (nulls last), then role
    and text, and duplicates are kept. Rows with a null ID form a single conversation. Each
    conversation becomes one training example, so it must fit in one row.
    """
    turn_expr = """struct(turn IS NULL AS unnumbered, turn,
        coalesce(role, '') AS role, coalesce(text, '') AS text)"""
    sorted_turns_expr = f"sort_array(collect_list({turn_expr}))"
    return df.groupBy("conv_id").agg(
        F.expr(
            f"transform({sorted_turns_expr}, one -> struct(one.role AS role, one.text AS text)) AS turns"
        )
    )
