import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stockyard.llm import chats

# made-up chat turns
RECORDS = {
    "messages": {"id": 7, "messages": [{"role": "system", "content": "Be brief."}, {"role": "human", "content": "Hi", "tokens": 1}, {"role": "assistant", "content": None}]},
    "conversations": {"conversations": [{"from": "human", "value": "Hi"}, {"from": "gpt", "value": "Hello"}]},
    "prompt": {"prompt": "Hi", "completion": "Hello", "meta": {"lang": "en"}},
    "instruction": {"instruction": "Add", "input": "1 2", "output": "3"},
    "question": {"data": {"question": "Why?", "answer": "So."}},
}
TURNS = {
    "messages": [("system", "Be brief."), ("human", "Hi"), ("assistant", "")],
    "conversations": [("user", "Hi"), ("assistant", "Hello")],
    "prompt": [("user", "Hi"), ("assistant", "Hello")],
    "instruction": [("user", "Add\n\n1 2"), ("assistant", "3")],
    "question": [("user", "Why?"), ("assistant", "So.")],
}


@pytest.mark.parametrize("name", RECORDS)
def test_layouts_become_turns(name):
    layout, turns = chats.Mappings(chats.LAYOUTS).turns(json.dumps(RECORDS[name]))
    assert layout == name and [(t["role"], t["text"]) for t in turns] == TURNS[name]


def test_fingerprint_ignores_order_and_tells_nesting():
    print_ = lambda x: chats.fingerprint(set(chats.field_paths(x)))
    assert print_({"a": 1, "b": [{"c": 1}, {"d": 2}]}) == print_({"b": [{"d": 0, "c": 0}], "a": "x"})
    assert len({print_(x) for x in ({"a": {"b": 1}}, {"a": [{"b": 1}]}, {"a": 1, "b": 1}, {"a.b": []})}) == 4


parts = st.lists(st.sampled_from(["<|", "im_end", "|>", "\n", "\\", "<", "|", "</s>", "[INST]", "[/", "INST]", "<<SYS>>", "a", "%0A", "é"]), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.tuples(st.one_of(parts, st.just("assistant")), parts), max_size=4))
def test_written_chats_read_back(turns):
    template = chats.Template()
    turns = [{"role": role, "text": text} for role, text in turns]
    text, spans = template.write(turns)
    assert template.read(text) == turns
    assert [template.plain(text[s["start"] : s["end"]]) for s in spans] == [t["text"] for t in turns if t["role"] == "assistant"]
    assert text.count(template.start) == text.count(template.end) == len(turns)
    assert not any(c in template.escaped(t["text"]) for t in turns for c in template.controls)


def test_records_of_a_table(spark):
    """Unknown layouts, text that isn't JSON, nulls, repeated rows and columns with clashing names stay, without turns."""
    odd = [None, "", "{", "[]", "3", '{"other": 1}', '{"messages": []}', '{"messages": [null, "x"]}', "[" * 100_000, '{"prompt": "\\ud800", "completion": 5}']
    rows = [(json.dumps(x), "x", "x") for x in RECORDS.values()] * 2 + [(x, None, "x") for x in odd]
    records = spark.createDataFrame(rows, "record string, turns string, loss string")
    out = chats.read_back(chats.formatted(chats.canonical(records, "record"))).collect()
    assert len(out) == len(rows)
    found = [r for r in out if r.layout]
    assert len(found) == 2 * len(RECORDS) + 3
    assert sorted(r.learned for r in found) == sorted(["", "Hello", "Hello", "3", "So."] * 2 + ["", "", "5"])
    assert all(r.formatted is None and r.turns is None and r.learned is None for r in out if not r.layout)
    assert chats.formatted(chats.canonical(records.limit(0), "record")).count() == 0
