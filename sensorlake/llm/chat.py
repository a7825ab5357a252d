"""Formatting conversations for training with a compiled template.

A template is text with ``{{ expression }}`` outputs and ``{% ... %}`` tags:
``for x in xs``/``endfor``, ``if``/``elif``/``else``/``endif``, and
``generation``/``endgeneration`` around what the model is to learn.
Expressions are names, fields (``turn.role``), quoted strings, ``+``, ``==``,
``!=``, ``not``, ``and``, ``or`` and filters (``text | escape``).  A template
reaches nothing but the values and filters it is given.

It is parsed into a syntax tree, constant parts are computed once, and the
tree becomes nested Python functions, so that rendering a conversation parses
nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Marks a turn with its role and its end.
TEMPLATE = (
    "{% for turn in turns %}"
    "{{ '### ' + (turn.role | label) + ': ' }}"
    "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
    "{% else %}{{ turn.text | escape }}{% endif %}"
    "{{ ' </turn>' + '\n' }}"
    "{% endfor %}"
)

#: What the standard template puts before a turn's role and after its text.
BEGIN, END = "### ", " </turn>\n"

PARTS = regex.compile(r"\{%\s*(.*?)\s*%\}|\{\{\s*(.*?)\s*\}\}", regex.DOTALL)
SYMBOLS = regex.compile(r"\s*(?:('[^']*'|\"[^\"]*\")|([A-Za-z_]\w*)|(==|!=|[|+().]))")

Node = tuple  # (kind, *children)
Values = dict[str, object]


def escape(text: object) -> str:
    """Control strings inside a text get a backslash, and so do backslashes."""
    return str(text).replace("\\", "\\\\").replace("</turn>", "\\</turn>").replace("###", "\\###")


def label(text: object) -> str:
    """A role; its colons are escaped too, since one ends it."""
    return escape(text).replace(":", "\\:")


def unescape(text: str) -> str:
    return regex.sub(r"\\(.)", r"\1", text, flags=regex.DOTALL)


FILTERS: dict[str, Callable[[object], str]] = {"escape": escape, "label": label}


class Expression:
    """Parses one expression; what binds loosest is tried first."""

    def __init__(self, source: str):
        self.symbols: list[str] = []
        at = 0
        while source[at:].strip():
            if not (found := SYMBOLS.match(source, at)):
                raise ValueError(f"unexpected {source[at:].strip()[:20]!r} in {source!r}")
            self.symbols.append(found[0].strip())
            at = found.end()
        self.source, self.at = source, 0

    def take(self, *wanted: str) -> str | None:
        if self.at < len(self.symbols) and self.symbols[self.at] in wanted:
            self.at += 1
            return self.symbols[self.at - 1]
        return None

    def whole(self) -> Node:
        tree = self.either()
        if self.at < len(self.symbols):
            raise ValueError(f"unexpected {self.symbols[self.at]!r} in {self.source!r}")
        return tree

    def either(self) -> Node:
        tree = self.both()
        while self.take("or"):
            tree = ("or", tree, self.both())
        return tree

    def both(self) -> Node:
        tree = self.compared()
        while self.take("and"):
            tree = ("and", tree, self.compared())
        return tree

    def compared(self) -> Node:
        if self.take("not"):
            return ("not", self.compared())
        tree = self.joined()
        if sign := self.take("==", "!="):
            tree = (sign, tree, self.joined())
        return tree

    def joined(self) -> Node:
        tree = self.filtered()
        while self.take("+"):
            tree = ("+", tree, self.filtered())
        return tree

    def filtered(self) -> Node:
        tree = self.value()
        while self.take("|"):
            tree = ("filter", tree, self.name(FILTERS))
        return tree

    def name(self, known: dict | None = None) -> str:
        found = self.symbols[self.at] if self.at < len(self.symbols) else ""
        if not found.isidentifier() or found.startswith("_") or (known is not None and found not in known):
            raise ValueError(f"unknown name {found!r} in {self.source!r}")
        self.at += 1
        return found

    def value(self) -> Node:
        if self.take("("):
            tree = self.either()
            if not self.take(")"):
                raise ValueError(f"a bracket stays open in {self.source!r}")
            return tree
        if self.at < len(self.symbols) and self.symbols[self.at][0] in "'\"":
            self.at += 1
            return ("constant", self.symbols[self.at - 1][1:-1])
        tree: Node = ("name", self.name())
        while self.take("."):
            tree = ("field", tree, self.name())
        return tree


def parse(template: str) -> Node:
    """The template's syntax tree."""
    parts: list[tuple[str, str]] = []
    at = 0
    for found in PARTS.finditer(template):
        parts += [("text", template[at : found.start()]), ("tag", found[1]) if found[1] is not None else ("output", found[2])]
        at = found.end()
    parts.append(("text", template[at:]))
    waiting = iter(parts)

    def block(*ends: str) -> tuple[Node, str]:
        """Nodes up to one of the ending tags, and that tag."""
        nodes: list[Node] = []
        for kind, content in waiting:
            word, _, rest = content.partition(" ") if kind == "tag" else (kind, "", "")
            if kind == "tag" and word in ends:
                return ("block", *nodes), content
            if kind == "text":
                nodes.append(("constant", content))
            elif kind == "output":
                nodes.append(Expression(content).whole())
            elif word == "for" and (named := regex.fullmatch(r"([A-Za-z]\w*)\s+in\s+(.+)", rest)):
                nodes.append(("for", named[1], Expression(named[2]).whole(), block("endfor")[0]))
            elif word == "if":
                nodes.append(branches(rest))
            elif word == "generation":
                nodes.append(("generation", block("endgeneration")[0]))
            else:
                raise ValueError(f"unexpected tag {content!r}")
        if ends:
            raise ValueError(f"missing tag {ends[-1]!r}")
        return ("block", *nodes), ""

    def branches(condition: str) -> Node:
        then, end = block("elif", "else", "endif")
        if end.startswith("elif"):
            return ("if", Expression(condition).whole(), then, branches(end.partition(" ")[2]))
        other = block("endif")[0] if end == "else" else ("constant", "")
        return ("if", Expression(condition).whole(), then, other)

    return block()[0]


#: What each operation computes from its operands' values.
OPERATIONS: dict[str, Callable] = {
    "+": lambda a, b: str(a) + str(b),
    "==": lambda a, b: a == b,
    "!=": lambda a, b: a != b,
    "and": lambda a, b: a and b,
    "or": lambda a, b: a or b,
    "not": lambda a: not a,
}


def fold(node: Node) -> Node:
    """The same tree with its constant parts computed and joined."""
    kind, *children = node
    children = [fold(c) if isinstance(c, tuple) else c for c in children]
    constant = [c[1] for c in children if isinstance(c, tuple) and c[0] == "constant"]
    if kind in OPERATIONS and len(constant) == len(children):
        return ("constant", OPERATIONS[kind](*constant))
    if kind == "filter" and constant:
        return ("constant", FILTERS[children[1]](constant[0]))
    if kind == "if" and children[0][0] == "constant":
        return children[1] if children[0][1] else children[2]
    if kind == "block":
        joined: list[Node] = []
        for child in children:
            for part in child[1:] if child[0] == "block" else (child,):
                if part[0] == "constant" and joined and joined[-1][0] == "constant":
                    joined[-1] = ("constant", str(joined[-1][1]) + str(part[1]))
                elif part != ("constant", ""):
                    joined.append(part)
        return joined[0] if len(joined) == 1 else ("block", *joined)
    return (kind, *children)


class Output:
    """Text written so far, and the spans that the model is to learn."""

    def __init__(self) -> None:
        self.parts: list[str] = []
        self.length = 0
        self.spans: list[tuple[int, int]] = []

    def write(self, text: str) -> None:
        self.parts.append(text)
        self.length += len(text)


def evaluator(node: Node) -> Callable[[Values], object]:
    """A function that computes an expression."""
    kind, *children = node
    if kind == "constant":
        return lambda values: children[0]
    if kind == "name":
        return lambda values: values[children[0]]
    of = [evaluator(c) for c in children if isinstance(c, tuple)]
    if kind == "field":
        return lambda values: of[0](values)[children[1]]
    if kind == "filter":
        apply = FILTERS[children[1]]
        return lambda values: apply(of[0](values))
    operation = OPERATIONS[kind]
    if len(of) == 1:
        return lambda values: operation(of[0](values))
    return lambda values: operation(of[0](values), of[1](values))


def writer(node: Node) -> Callable[[Values, Output], None]:
    """A function that writes what a part of the template stands for."""
    kind, *children = node
    if kind == "constant":
        text = str(children[0])
        return lambda values, out: out.write(text)
    if kind == "block":
        steps = [writer(c) for c in children]

        def write_all(values: Values, out: Output) -> None:
            for step in steps:
                step(values, out)

        return write_all
    if kind == "for":
        name, items, body = children[0], evaluator(children[1]), writer(children[2])

        def write_each(values: Values, out: Output) -> None:
            for item in items(values):
                body({**values, name: item}, out)

        return write_each
    if kind == "if":
        test, then, other = evaluator(children[0]), writer(children[1]), writer(children[2])
        return lambda values, out: (then if test(values) else other)(values, out)
    if kind == "generation":
        inner = writer(children[0])

        def write_marked(values: Values, out: Output) -> None:
            start = out.length
            inner(values, out)
            out.spans.append((start, out.length))

        return write_marked
    value = evaluator(node)
    return lambda values, out: out.write(str(value(values)))


@lru_cache(maxsize=16)
def compiled(template: str) -> Callable[..., tuple[str, list[tuple[int, int]]]]:
    """A function from the template's values to its text and learned spans."""
    write = writer(fold(parse(template)))

    def render(**values: object) -> tuple[str, list[tuple[int, int]]]:
        out = Output()
        write(values, out)
        return "".join(out.parts), out.spans

    return render


def _label_end(formatted: str, at: int) -> int:
    """Where the role that begins at ``at`` ends: at the first colon that no
    backslash escapes."""
    while (at := formatted.find(":", at)) >= 0:
        before = at
        while formatted[before - 1] == "\\":
            before -= 1
        if (at - before) % 2 == 0:
            return at
        at += 1
    return -1


def read_back(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a conversation that the standard template
    formatted.  A space before the closing mark shows its turn's end: inside a
    text a backslash stands there."""
    turns, at = [], 0
    while at < len(formatted):
        colon = _label_end(formatted, at + len(BEGIN))
        end = formatted.find(END, colon + 1)
        if not formatted.startswith(BEGIN, at) or colon < 0 or end < 0:
            raise ValueError(f"no turn begins at {at}")
        turns.append((unescape(formatted[at + len(BEGIN) : colon]), unescape(formatted[colon + 2 : end])))
        at = end + len(END)
    return turns


def format_conversations(turns: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """``(conv_id, formatted, spans)`` for each conversation of
    ``turns(conv_id, turn, role, text)``; ``spans`` are the starts and ends,
    in characters, of what the model is to learn.

    Turns are ordered by ``turn``, then role and text, nulls first.  Null
    roles and texts are empty.  Repeated rows are repeated turns; rows without
    a conversation id form one conversation; an empty table gives no row.
    """
    told = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(told)).alias("turns"))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compiled(template)
        for batch in batches:
            made = [render(turns=turns) for turns in batch.column(1).to_pylist()]
            spans = pa.array([[{"start": a, "end": b} for a, b in spans] for _, spans in made], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([text for text, _ in made], pa.string()), spans], ["conv_id", "formatted", "spans"])

    return grouped.mapInArrow(formatted, "conv_id long, formatted string, spans array<struct<start: long, end: long>>")


def digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them:
    ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``.  The first checksum covers each turn's role and text,
    each followed by a newline; the second all text under the loss mask."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for formatted, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                turns = read_back(formatted)
                learned = "".join(unescape(formatted[s["start"] : s["end"]]) for s in spans)
                rows.append((len(turns), "".join(f"{role}\n{text}\n" for role, text in turns), len(learned), learned, len(formatted)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
            types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))], ["conv_id", "n_turns", "turns", "loss_chars", "loss", "formatted_chars"])

    read_rows = conversations.select("conv_id", "formatted", "spans").mapInArrow(read, "conv_id long, n_turns long, turns string, loss_chars long, loss string, formatted_chars long")
    return read_rows.select("conv_id", "n_turns", F.sha2("turns", 256).alias("turns_sha256"), "loss_chars", F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
