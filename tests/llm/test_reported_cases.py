"""Pages, notices and benchmark items that are easy to get wrong. All texts are made up for the tests."""

import pytest

from spendscope.llm.decontamination import find_benchmark_items
from spendscope.llm.html_blocks import blocks_of
from spendscope.llm.license_texts import license_texts


@pytest.mark.parametrize(
    "html",
    [
        "<html><head><title>T</title><p>Article text.",
        "<html><head><meta charset=utf-8><title>T</title>Article text.",
        "<head><style>p {}</style><link rel=x></head>Article text.",
        "<title>T</title><script>let a = '<p>'</script><div>Article text.</div>",
    ],
)
def test_the_body_may_start_without_a_tag(html):
    assert [text for text, _ in blocks_of(html)] == ["Article text."]


@pytest.mark.parametrize("depth", [5, 59, 60, 61, 500])
def test_a_closing_tag_ends_everything_inside_it(depth):
    blocks = blocks_of("<nav>" + "<div>" * depth + "Menu</nav><article><p>Article text.</article>")
    assert [("nav" in path, text) for text, path in blocks] == [(True, "Menu"), (False, "Article text.")]


def test_notices_keep_to_their_license(spark):
    texts = {
        "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-SA 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-notice",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa-notice",
        "Licensed under the Eclipse Public License, Version 2.0": "",
        "Licensed under the Apache License, Version 2.0": "apache,apache-notice",
    }
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    assert {r.text: r.license.labels for r in license_texts(docs).collect()} == texts


def test_items_without_an_id_are_found_too(spark):
    one = "the quick amber fox jumps over seven lazy dogs near an old river bank tonight"
    two = "many small boats cross the northern bay before winter storms close every harbour again"
    items = spark.createDataFrame([(None, one), (4, two)], "item_id long, text string")
    docs = spark.createDataFrame([(1, f"{one} and then {two}"), (2, "nothing of this kind stands here at all")], "doc_id long, text string")
    found = {r.doc_id: r.contamination for r in find_benchmark_items(docs, items).collect()}
    assert found[1].item_ids == [4, None] and found[1].share == 1.0 and found[2].item_ids == []
