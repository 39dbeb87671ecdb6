"""The document measures agree with a plain Python count, and junk is told from prose."""

from __future__ import annotations

import re
import textwrap

from agora.llm.quality_rules import clean_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = {}
    for w in windows:
        seen[w] = seen.get(w, 0) + 1
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    symbols = sum(text.count(c) for c in "#*$%&|<>")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated), failed


def test_measures_equal_a_plain_count(spark):
    texts = [*ODD_TEXTS, prose(1, 80), prose(2, 60) + "\n" + prose(2, 60), "a b a b a b a c a b a", "x #y $%z\n" * 4, "a b c d a b c " * 9]
    rows = {r.doc_id: r for r in clean_documents(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == measures(text), text


def test_lines_that_are_no_prose_go_and_mostly_junk_documents_too(spark):
    good = prose(3, 90)
    shouted = " ".join(w + "!!" for w in prose(4, 90).upper().split())
    links = " | ".join(prose(5, 90).split())
    texts = [good + "\nAll rights reserved.", shouted, links, good + "\n" + links, prose(6, 90, 90).rstrip("."), good]
    rows = sorted(clean_documents(documents(spark, texts)).collect())
    assert [r.kept for r in rows] == [True, False, False, False, False, True]
    assert rows[0].clean_text == good == rows[5].clean_text
    assert rows[3].clean_text == good


def test_lines_padded_to_a_fixed_width_stay(spark):
    padded = "\n".join(line.ljust(120) for line in prose(8, 90).split("\n"))
    row = clean_documents(documents(spark, [padded])).first()
    assert row.kept and row.clean_text == padded


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, [prose(7, 60)] * 2, [None, None])
    assert clean_documents(docs.limit(0)).count() == 0
    assert [r.kept for r in clean_documents(docs).collect()] == [True, True]


def test_prose_is_kept_whatever_its_line_width(spark):
    paragraphs = [" ".join(prose(10 * k + i, n).replace("\n", " ").replace(".", "") + "." for i, n in enumerate((25, 8, 31, 14))) for k in range(5)]
    widths = (30, 45, 60, 72, 100, 5_000)
    texts = ["\n\n".join(textwrap.fill(p, width) for p in paragraphs) for width in widths]
    texts += ["\n".join(textwrap.fill(p, width) for p in paragraphs) for width in widths]
    rows = sorted(clean_documents(documents(spark, texts)).collect())
    assert all(r.kept and r.lost_share < 0.1 for r in rows)


def test_menus_and_link_rows_go_from_wrapped_text(spark):
    wrapped, other = (textwrap.fill(" ".join(prose(i, 20).replace("\n", " ") for i in range(first, first + 9)), 72) for first in (0, 20))
    menu = "\n".join(["Home", "Products and services", "About us", "Contact", "Jobs"] * 12)
    links = " | ".join(prose(5, 30).split())
    texts = [menu, f"{menu}\n\n{wrapped}", f"{wrapped}\n{links}\n\n{other}\nAlle Rechte vorbehalten."]
    rows = sorted(clean_documents(documents(spark, texts)).collect())
    assert [r.kept for r in rows] == [False, True, True]
    assert "Products" not in rows[1].clean_text and "|" not in rows[2].clean_text and "Rechte" not in rows[2].clean_text
