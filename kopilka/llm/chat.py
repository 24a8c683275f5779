"""Chat formatting: records of many layouts become one template with a loss mask.

A record's layout is recognised by its fingerprint, a hash of its nested field
paths, which selects a declarative mapping to canonical turns (role, text).  Each
turn is then written between template marks.  Marks that occur inside a text are
escaped, so the exact turns can be read back.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, functions as F

from kopilka.llm.tables import shuffle_partitions

START, END = "<|im_start|>", "<|im_end|>"
# A mark can only begin with "<|"; inside texts a backslash goes between, one more than the text has there.
_OPEN, _ESCAPED = re.compile(r"<(\\*)\|"), re.compile(r"<(\\*)\\\|")
_TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*)" + re.escape(END) + r"\n", re.DOTALL)


@dataclass(frozen=True)
class Layout:
    """Maps records with certain fields to turns.

    Each turn is (role, text paths): the texts found are joined by an empty line.
    A role that starts with a dot names the field that holds it.  With ``each`` the turns are repeated
    for every element of that list, and their paths start there, after a system turn if the record
    itself has a ``system`` text.  ``optional`` paths may be absent; one that no turn names is passed over.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    each: str | None = None
    optional: tuple[str, ...] = ()


LAYOUTS = (
    Layout(((".role", ("text",)),)),
    # a prompt beside such a list repeats its first turn
    Layout(((".role", ("content",)),), each="messages", optional=("system", "prompt")),
    Layout(((".from", ("value",)),), each="conversations", optional=("system", "prompt")),
    Layout((("user", ("prompt",)), ("assistant", ("response",)))),
    Layout((("user", ("prompt",)), ("assistant", ("completion",)))),
    Layout((("user", ("question",)), ("assistant", ("answer",)))),
    Layout((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))), optional=("system", "input")),
)
# Other names of roles in lists of messages.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def _layout_paths(layout: Layout) -> set[str]:
    fields = {p for role, texts in layout.turns for p in (*texts, *([role[1:]] if role.startswith(".") else []))}
    return {f"{layout.each}[].{p}" for p in fields} | set(layout.optional) if layout.each else fields


KNOWN_PATHS = frozenset().union(*map(_layout_paths, LAYOUTS))


def field_paths(value: object, path: str = "") -> set[str]:
    """The paths of all fields in a JSON value that hold no object; a list adds [] to its path."""
    if isinstance(value, dict):
        return set().union(*(field_paths(v, f"{path}.{k}" if path else k) for k, v in value.items()))
    if isinstance(value, list) and value:
        return set().union(*(field_paths(v, f"{path}[]") for v in value))
    return {path}


def fingerprint(paths: set[str]) -> int:
    """Hash of the paths that some layout knows; others, like ids or sources, make no difference."""
    return xxhash.xxh64_intdigest("\n".join(sorted(paths & KNOWN_PATHS)))


def _by_fingerprint() -> dict[int, Layout]:
    found = {}
    for layout in LAYOUTS:
        for n in range(len(layout.optional) + 1):
            for absent in combinations(layout.optional, n):
                found[fingerprint(_layout_paths(layout) - set(absent))] = layout
    return found


def record_turns(record: dict, layouts: dict[int, Layout]) -> list[tuple[str, str]] | None:
    """Canonical (role, text) turns of a record, or None if no layout has its fingerprint."""
    if (layout := layouts.get(fingerprint(field_paths(record)))) is None:
        return None
    turns = [("system", str(record["system"]))] if layout.each and record.get("system") else []
    for element in record[layout.each] if layout.each else [record]:
        for role, texts in layout.turns:
            if not role.startswith(".") and not any(t in element for t in texts):
                continue
            name = role if not role.startswith(".") else element.get(role[1:]) or ""
            parts = [str(element[t]) for t in texts if element.get(t) is not None]
            turns.append((ROLE_NAMES.get(name, name) if layout.each else name, "\n\n".join(p for p in parts if p)))
    return turns


def canonical_turns(records: DataFrame) -> DataFrame:
    """(conv_id, turn, part, role, text) of ``records`` (conv_id, turn, record), each record a JSON object as text.

    A record may hold a whole conversation or one turn.  A null text or role is
    empty.  A record that is null, isn't an object or has an unknown layout gives
    one row with null role and text, so that it can be found.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layouts = _by_fingerprint()
        for batch in batches:
            rows = []
            for conv_id, turn, record in zip(*(c.to_pylist() for c in batch.columns)):
                try:
                    value = json.loads(record or "null")
                except ValueError:
                    value = None
                turns = record_turns(value, layouts) if isinstance(value, dict) else None
                rows += [(conv_id, turn, k, *t) for k, t in enumerate([(None, None)] if turns is None else turns)]
            types = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*rows)] or [()] * 5, types)],
                                             names=["conv_id", "turn", "part", "role", "text"])

    return records.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "record").mapInArrow(
        convert, "conv_id long, turn long, part long, role string, text string")


def escape(text: str) -> str:
    return _OPEN.sub(r"<\1\\|", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1|", text)


def template(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn, and where the part starts and ends that a model is trained on: an assistant's text."""
    head = f"{START}{json.dumps(escape(role), ensure_ascii=False)[1:-1]}\n"
    body = escape(text)
    start, end = (len(head), len(head) + len(body)) if role == "assistant" else (0, 0)
    return f"{head}{body}{END}\n", start, end


def parse(formatted: str) -> tuple[str, str]:
    """The role and text of a formatted turn."""
    role, text = _TURN.fullmatch(formatted).groups()
    return unescape(json.loads(f'"{role}"')), unescape(text)


def format_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, part, formatted, loss_start, loss_end) for each canonical turn; rows without a role are left out.

    A conversation's training text is its turns' ``formatted`` in order of turn
    and part.  Turns are formatted apart, so a conversation may be of any length.
    """

    @F.arrow_udf("formatted string, loss_start long, loss_end long")
    def formatted(roles: pa.Array, texts: pa.Array) -> pa.Array:
        rows = [template(r, t) for r, t in zip(roles.to_pylist(), texts.to_pylist())]
        columns = [*zip(*rows)] or [(), (), ()]
        return pa.StructArray.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                          names=["formatted", "loss_start", "loss_end"])

    return (turns.where("role is not null and text is not null").withColumn("f", formatted.asNondeterministic()("role", "text"))
            .select("conv_id", "turn", "part", "f.*"))


SUMMARY = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(formatted: DataFrame) -> DataFrame:
    """One row for each conversation of formatted turns, from what is read back out of them.

    turns_sha256 covers role, line feed, text, line feed of every turn;
    loss_chars and loss_sha256 the unescaped text under the loss mask.  Turns with
    equal numbers are ordered by their content.  A conversation is read turn by turn, never held whole.
    """

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in SUMMARY.split(", ")]
        types = [pa.string() if n.endswith("sha256") else pa.int64() for n in names]
        current, done = None, []

        def close() -> None:
            if current:
                conv_id, n, turns, chars, loss, total = current
                done.append((conv_id, n, turns.hexdigest(), chars, loss.hexdigest(), total))

        def out() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip([*zip(*done)] or [()] * len(names), types)], names=names)
            done.clear()
            return batch

        for batch in batches:
            for conv_id, text, start, end in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_end"))):
                if not current or current[0] != conv_id:
                    close()
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, content = parse(text)
                trained = unescape(text[start:end])
                current[1] += 1
                current[2].update(f"{role}\n{content}\n".encode())
                current[3] += len(trained)
                current[4].update(trained.encode())
                current[5] += len(text)
            yield out()
        close()
        yield out()

    return (formatted.repartition(shuffle_partitions(formatted.sparkSession), "conv_id")
            .sortWithinPartitions("conv_id", "turn", "part", "formatted").mapInArrow(summarise, SUMMARY))


def turn_records(conversations: DataFrame) -> DataFrame:
    """Rows of a table with one turn each (conv_id, turn, role, text) as records for ``canonical_turns``."""
    text = F.coalesce("text", F.lit("")).alias("text")
    return conversations.select("conv_id", "turn", F.to_json(F.struct(F.coalesce("role", F.lit("")).alias("role"), text)).alias("record"))
