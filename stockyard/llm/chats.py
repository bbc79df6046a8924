"""Chat records of many layouts as one text each, with the parts that a model learns from.

A record's layout is told by its nested field paths: their hash selects a
declarative mapping that says where turns, roles and texts stand. Every mapped
record becomes turns of one form, which a template writes out. Control strings
inside a text are escaped, so that the written text can be read back.
"""

from __future__ import annotations

import itertools
import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role:string,text:string>>"

@dataclass(frozen=True)
class Layout:
    """Where the turns of a record stand.

    Either ``turns`` names a list whose items hold ``role`` and ``text``, with roles that
    ``names`` may translate, or ``parts`` gives the role of each field in order. Fields in
    ``optional`` may be missing.
    """

    name: str
    turns: str = ""
    role: str = ""
    text: str = ""
    names: tuple[tuple[str, str], ...] = ()
    parts: tuple[tuple[str, str], ...] = ()
    optional: tuple[str, ...] = ()

    def path_sets(self) -> Iterator[frozenset[str]]:
        """Every set of paths that a record of this layout can have."""
        if self.turns:
            yield frozenset({f"{self.turns}[]"})  # no turns
            yield frozenset({f"{self.turns}[]", f"{self.turns}[].{self.role}", f"{self.turns}[].{self.text}"})
        fields = [path for path, _ in self.parts]
        for n in range(len(self.optional) + 1 if fields else 0):
            for out in itertools.combinations(self.optional, n):
                yield frozenset(fields) - set(out)

    def read(self, record: dict) -> list[dict[str, str]]:
        if self.turns:
            names = dict(self.names)
            found = [(_plain(x.get(self.role)), _plain(x.get(self.text))) for x in _at(record, self.turns) if isinstance(x, dict)]
            return [{"role": names.get(role, role), "text": text} for role, text in found]
        found = [(role, _at(record, path)) for path, role in self.parts]
        turns: list[dict[str, str]] = []
        for role, text in ((role, _plain(text)) for role, text in found if text is not None):
            if turns and turns[-1]["role"] == role:  # an instruction and its input are one turn
                turns[-1]["text"] += f"\n\n{text}" if text else ""
            else:
                turns.append({"role": role, "text": text})
        return turns


LAYOUTS = (
    Layout("messages", turns="messages", role="role", text="content"),
    Layout("conversations", turns="conversations", role="from", text="value", names=(("human", "user"), ("gpt", "assistant"))),
    Layout("prompt", parts=(("system", "system"), ("prompt", "user"), ("completion", "assistant")), optional=("system",)),
    Layout("response", parts=(("system", "system"), ("prompt", "user"), ("response", "assistant")), optional=("system",)),
    Layout("instruction", parts=(("system", "system"), ("instruction", "user"), ("input", "user"), ("output", "assistant")), optional=("system", "input")),
    Layout("question", parts=(("data.context", "system"), ("data.question", "user"), ("data.answer", "assistant")), optional=("data.context",)),
)


def _plain(value: object) -> str:
    """A value as text: null is empty, and half of a surrogate pair becomes a question mark."""
    text = value if isinstance(value, str) else "" if value is None else json.dumps(value, ensure_ascii=False)
    return text if text.isascii() else text.encode("utf-8", "replace").decode()


def _at(record: dict, path: str) -> object:
    for name in path.split("."):
        record = record.get(name) if isinstance(record, dict) else None
    return record


def field_paths(value: object, at: str = "") -> Iterator[str]:
    """The paths of all fields, ``a.b`` in an object and ``a[].b`` in a list of objects; an object itself has none."""
    if isinstance(value, dict):
        for name, inner in value.items():
            yield from field_paths(inner, f"{at}.{name}" if at else name)
    elif isinstance(value, list):
        yield f"{at}[]"
        for inner in value:
            yield from field_paths(inner, f"{at}[]") if isinstance(inner, dict) else ()
    else:
        yield at


def fingerprint(paths: frozenset[str] | set[str]) -> int:
    """A hash of a set of field paths, whatever their order."""
    return xxhash.xxh64_intdigest("\n".join(sorted(paths)).encode("utf-8", "replace"))


class Mappings:
    """Layouts by the fingerprint of their paths. Fields that no layout names don't count."""

    def __init__(self, layouts: tuple[Layout, ...]):
        self.by_print = {fingerprint(paths): layout for layout in reversed(layouts) for paths in layout.path_sets()}
        self.known = frozenset().union(*(paths for layout in layouts for paths in layout.path_sets()))

    def turns(self, record: str | None) -> tuple[str | None, list[dict[str, str]] | None]:
        """The name of a record's layout and its turns; neither for text that isn't JSON or has no known layout."""
        try:
            value = json.loads(record or "null")
            layout = self.by_print.get(fingerprint(self.known.intersection(field_paths(value)))) if isinstance(value, dict) else None
            return (layout.name, layout.read(value)) if layout else (None, None)
        except (ValueError, RecursionError):  # no JSON, or nested too deeply
            return None, None


def canonical(records: DataFrame, column: str, layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """``records`` with ``layout`` and ``turns`` in place of the JSON text in ``column``.

    All rows stay. Both are null for a record that is null, no JSON object or of
    no known layout; columns of these names are replaced.
    """
    mappings = Mappings(layouts)

    @F.pandas_udf(f"layout string, turns {TURNS}")
    def mapped(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([mappings.turns(x) for x in texts], columns=["layout", "turns"], dtype=object)

    found = records.withColumn(column, mapped(column))
    return found.withColumns({"layout": F.col(column)["layout"], "turns": F.col(column)["turns"]}).drop(*{column} - {"layout", "turns"})


@dataclass(frozen=True)
class Template:
    """How a turn is written: ``start``, role, line break, text, ``end``.

    ``controls`` are strings that mean something to this or another template. In a text
    they get a backslash behind their first character, beside any that stand there already.
    """

    start: str = "<|im_start|>"
    end: str = "<|im_end|>\n"
    controls: tuple[str, ...] = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    learned: tuple[str, ...] = ("assistant",)

    def _pattern(self, repeats: str) -> str:
        return "|".join(rf"(?<={re.escape(c[0])})\\{repeats}(?={re.escape(c[1:])})" for c in self.controls)

    def escaped(self, text: str) -> str:
        if "\\" not in text and not any(c in text for c in self.controls):
            return text
        return re.sub(self._pattern("*"), lambda m: m[0] + "\\", text)

    def plain(self, text: str) -> str:
        return re.sub(self._pattern("+"), lambda m: m[0][1:], text) if "\\" in text else text

    def write(self, turns: list[dict[str, str]]) -> tuple[str, list[dict[str, int]]]:
        """The text of a conversation, and the places in it that a model learns from."""
        out, at, spans = [], 0, []
        for turn in turns:
            role = self.escaped(turn["role"]).replace("%", "%25").replace("\n", "%0A")
            parts = self.start, role, "\n", self.escaped(turn["text"]), self.end
            begin = at + sum(map(len, parts[:3]))
            if turn["role"] in self.learned:
                spans.append({"start": begin, "end": begin + len(parts[3])})
            out += parts
            at = begin + len(parts[3]) + len(self.end)
        return "".join(out), spans

    def read(self, text: str) -> list[dict[str, str]]:
        """The turns that ``write`` made a text from."""
        turns = []
        for part in text.split(self.start)[1:]:
            role, _, own = part.partition("\n")
            role = self.plain(role.replace("%0A", "\n").replace("%25", "%"))
            turns.append({"role": role, "text": self.plain(own.removesuffix(self.end))})
        return turns


def formatted(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """``chats`` with their ``turns`` written out as ``formatted``, and ``loss``, the character spans to learn from.

    Both are null where ``turns`` is; a conversation without turns is an empty text.
    """

    @F.pandas_udf("formatted string, loss array<struct<start:int,end:int>>")
    def written(turns: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(None, None) if x is None else template.write(x) for x in turns], columns=["formatted", "loss"], dtype=object)

    found = chats.withColumn("turns", written("turns"))
    return found.withColumns({"formatted": F.col("turns.formatted"), "loss": F.col("turns.loss")}).drop("turns")


def read_back(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Formatted chats with the ``turns`` that they hold and all text to learn from, unescaped, as ``learned``."""

    @F.pandas_udf(f"turns {TURNS}, learned string")
    def read(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = [(None, None) if t is None else (template.read(t), "".join(template.plain(t[s["start"] : s["end"]]) for s in own)) for t, own in zip(texts, spans)]
        return pd.DataFrame(rows, columns=["turns", "learned"], dtype=object)

    found = chats.withColumn("turns", read("formatted", "loss"))
    return found.withColumns({"learned": F.col("turns.learned"), "turns": F.col("turns.turns")})
