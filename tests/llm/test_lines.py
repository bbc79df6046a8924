import numpy as np
import pytest
from tables import documents, odd_documents, stored, words

from stockyard.llm import edits, lines


def line(seed, n=40):
    return " ".join(words(seed, n, 5000))


def test_one_occurrence_of_equal_and_similar_lines_stays(spark, scratch):
    edited = (line(1, 600) + " end").replace(" ", "  ", 3).upper()  # one word more, other case and spacing
    texts = [
        "\n".join([line(1, 600), line(2), "too short", line(3)]),
        "\n".join([line(4), line(2), "too short", edited, line(4)]),
        None,
        line(5),
    ]
    out = {r.doc_id: r for r in lines.without_repeated_lines(stored(documents(spark, texts), scratch)).collect()}
    assert out[0].text == texts[0] and out[2].text is None and out[3].text == texts[3]
    assert out[1].text == "\n".join([line(4), "too short"])
    assert out[1].n_chars == len(out[1].text)


def test_short_lines_go_from_documents_that_keep_no_longer_one(spark, scratch):
    texts = ["\n".join([line(1), "All rights reserved.", line(2)]), "\n".join([line(2), "all rights reserved", line(1), "new here"]), "All rights reserved.", line(3) + "\nAll rights reserved."]
    out = {r.doc_id: r.text for r in lines.without_repeated_lines(stored(documents(spark, texts), scratch)).collect()}
    assert out == {0: texts[0], 1: "new here", 2: "", 3: texts[3]}


def test_lines_without_spaces(spark, scratch):
    texts = ["今日はとても良い天気です。\n" + line(1), line(2) + "\n今日はとても良い天気です。", line(3) + "\nวันนี้อากาศดีมาก", line(4) + "\nวันนี้อากาศดีมาก"]
    out = {r.doc_id: r.text for r in lines.without_repeated_lines(stored(documents(spark, texts), scratch)).collect()}
    assert out == {0: texts[0], 1: line(2), 2: texts[2], 3: line(4)}


def distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(y, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (a != b))
    return row[-1]


def edited(own, seed, edits):
    """``own`` with words replaced, removed and added at random places."""
    draw, own = np.random.default_rng(seed), list(own)
    for k in range(edits):
        at = int(draw.integers(len(own)))
        own[at : at + int(draw.integers(2))] = [f"new{seed}x{k}"] * int(draw.integers(2))
    return own


def test_rarity_counts_every_text(spark):
    texts = ["Common\ncommon."] * 2997 + ["rare, common"] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "row long, text string")
    rarity = lines.word_rarity(rows)
    told = rarity[edits.word_classes(lines.hashed_words([b"rare common"])[0], lines.CLASSES)]
    assert told == pytest.approx(np.log2([6000 / 3, 6000 / 5997]))


def test_similar_lines_share_a_key():
    """Of lines with as many words replaced as allowed, nearly all share a key."""
    rarity = np.full(lines.CLASSES, 12.0)
    for n, least in ((10, 0.9), (20, 0.95), (30, 0.95), (60, 0.95), (400, 0.95)):
        met = []
        for seed in range(300):
            x, draw = words(seed, n, 5000), np.random.default_rng(seed)
            at = draw.choice(n, n // 10, replace=False)
            y = [f"new{seed}x{i}" if i in at else w for i, w in enumerate(x)]
            hashes, first, sizes = lines.hashed_words([" ".join(x).encode(), " ".join(y).encode()])
            met.append(np.intersect1d(*edits.block_keys(hashes, first, sizes, rarity, 20)).size > 0)
        assert np.mean(met) >= least, n


def test_edit_distance():
    """The table of distances and the walk along its diagonals agree with the plain distance."""
    for seed in range(400):
        x = words(seed, 1 + seed % 90, 20 if seed % 2 else 5000)
        y = edited(x, seed, int(np.random.default_rng(seed).integers(len(x) // 10 + 3))) or ["none"]
        number = {w: i for i, w in enumerate(dict.fromkeys(x + y))}
        a, b = (np.array([number[w] for w in own], np.uint32) for own in (x, y))
        d = distance(x, y)
        assert edits.distances(a, [b, a]).tolist() == [d, 0]
        assert edits.within(a, b) == (d <= max(len(x), len(y)) // 10)


@pytest.mark.parametrize("long", [edits.LONG, 15])
def test_lines_with_a_tenth_of_their_words_replaced(spark, scratch, monkeypatch, long):
    monkeypatch.setattr(edits, "LONG", long)
    own, texts = [words(i, n, 5000) for n in (10, 20, 30) for i in range(60)], []
    for k, x in enumerate(own):
        at = np.random.default_rng(k).choice(len(x), len(x) // 10, replace=False)
        texts.append(" ".join(f"new{k}x{i}" if i in at else w for i, w in enumerate(x)))
    docs = stored(documents(spark, [" ".join(x) for x in own] + texts), scratch)
    out = {r.doc_id: r.text for r in lines.without_repeated_lines(docs).collect()}
    assert all(out[i] == " ".join(x) for i, x in enumerate(own))
    for n in range(3):
        assert np.mean([out[len(own) + i] == "" for i in range(60 * n, 60 * n + 60)]) >= 0.9


def test_groups_match_brute_force(spark, scratch):
    """Chains of similar lines leave one line each, whatever order they stand in."""
    own = [words(i, 40, 5000) for i in range(12)]
    texts, group = [], []
    for i, x in enumerate(own):
        for k in range(12):
            texts.append(x)
            group.append(i)
            x = edited(x, 100 * i + k, 2)
    order = np.random.default_rng(3).permutation(len(texts))
    texts, group = [texts[i] for i in order], [group[i] for i in order]
    near = lambda i, j: distance(texts[i], texts[j]) <= max(len(texts[i]), len(texts[j])) // 10
    least = list(range(len(texts)))
    links = [(i, j) for i in range(len(texts)) for j in range(i) if group[i] == group[j] and near(i, j)]
    for _ in texts:
        for i, j in links:
            least[i] = least[j] = min(least[i], least[j])
    out = lines.without_repeated_lines(stored(documents(spark, [" ".join(x) for x in texts]), scratch)).where("text <> ''").collect()
    assert sorted(r.doc_id for r in out) == sorted(set(least))


def test_same_words_in_other_orders(spark, scratch):
    """Many lines share all their words, but only one edit leads from each first half to its partner. Nearly all are found."""
    menu = words(5, 12, 5000)
    orders = [list(np.random.default_rng(i).permutation(menu)) for i in range(40)]
    texts = [" ".join(x) for x in orders] + [" ".join([*x[:-1], f"new{i}"]) for i, x in enumerate(orders)]
    out = {r.doc_id: r.text for r in lines.without_repeated_lines(stored(documents(spark, texts), scratch)).collect()}
    assert all(out[i] == texts[i] for i in range(40)) and sum(out[40 + i] == "" for i in range(40)) >= 36


def test_long_words_differ_by_their_ends(spark, scratch):
    numbers = [" ".join(str(1_700_000_000 + 97 * i + k * k) for k in range(8)) for i in range(20)]
    numbers += ["международный международная международное международные международных", "международному международною международном международными междометие"]
    docs = stored(documents(spark, numbers), scratch)
    assert sorted(r.text for r in lines.without_repeated_lines(docs).collect()) == sorted(numbers)
    hashes, first, sizes = lines.hashed_words([x.encode() for x in numbers])
    assert len(set(hashes)) == len(set(" ".join(numbers).split())) and len(set(lines.sketched(hashes, first, sizes))) == len(numbers)


def test_odd_rows(spark, scratch):
    docs = odd_documents(spark, scratch)
    out = lines.without_repeated_lines(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    assert lines.without_repeated_lines(docs.limit(0)).count() == 0
