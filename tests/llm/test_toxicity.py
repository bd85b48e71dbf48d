from demandcast.llm.toxicity import (
    THRESHOLD, Lexicon, TermMatcher, choose_terms, drop_toxic, edits_allowed, is_quoted, learn_lexicon, score_toxicity, toxicity_job,
    weigh_misspelled,
)

DOCS = "doc_id bigint, text string, score string"
TERMS = Lexicon(frozenset({"moron", "pathetic", "scum"}), frozenset({"loweq"}), frozenset({"moren"}))


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_automaton_agrees_with_edit_distance():
    matcher = TermMatcher(TERMS)
    words = {"moron", "pathetic"}
    for _ in range(2):
        words |= {w[:i] + c + w[j:] for w in words for i in range(len(w) + 1) for j in (i, i + 1) for c in ("", "o", "x")}
    words = sorted(words)[::7]
    for word in words:
        near = any(distance(word, t) <= edits_allowed(t) for t in TERMS.words)
        assert (matcher.weight(word) > 0) == (near and word not in TERMS.clean), word


def test_stems_take_any_ending_and_short_terms_no_errors():
    weight = TermMatcher(TERMS).weight
    assert weight("loweq") and weight("loweqabc") and not weight("lowe") and not weight("lowxq")
    assert weight("scum") and not weight("scam")


def test_errors_in_first_letters_and_stems():
    # Made-up misspellings for the test.
    weight = TermMatcher(TERMS).weight
    assert weight("*oron") and weight("oron") and weight("xmoron") and weight("$athet1c")
    assert weight("1oweqabc") and weight("lowxqabc") and not weight("1owxqabc")


def test_one_misspelled_term_is_enough_if_clean_texts_have_none_like_it(make):
    # Made-up texts for the test.
    docs = make([(i, "good words " + "moron" * (i < 40), "") for i in range(100)], DOCS)
    lexicon = learn_lexicon(docs, make([(i, int(i < 40)) for i in range(100)], "doc_id bigint, toxic int"))
    assert TermMatcher(lexicon).score("you *oron") >= THRESHOLD
    assert weigh_misspelled([{"m*ron"}] * 10, ([{"morn"}] * 10, [{"boron"}] * 10)) < 0.5
    assert weigh_misspelled([], ([], [])) == 0.5


def test_quotation_counts_less():
    # Made-up sentences for the test.
    matcher = TermMatcher(TERMS)
    plain, quoted = matcher.score("you are a moron today"), matcher.score('the sign read "you moron" in red')
    assert plain > 0.7 > quoted > 0
    assert matcher.score("they called him a moron") == quoted
    assert is_quoted("«a b»", 3, 4) and not is_quoted("«a» b «c»", 4, 5)


def test_quotation_ends_where_it_is_closed():
    # Made-up sentences for the test.
    score = TermMatcher(TERMS).score
    long_quotation = '"' + "we walked along the river " * 8 + '"'
    assert score(f'{long_quotation} you moron, he was told in "the park"') > 0.7
    assert score("i called you yesterday, you moron") > 0.7
    assert score(f'"{"we walked along the river " * 8} moron" she read') < 0.7


def test_stem_of_clean_texts_counts_when_it_repeats(make):
    # Made-up texts for the test.
    use = lambda i, n: " ".join(f"drok{chr(97 + (i + j) % 26)}{i}" for j in range(n))
    docs = make([(i, f"good words {use(i, 3 if i < 40 else i % 2)}", "") for i in range(200)], DOCS)
    lexicon = learn_lexicon(docs, make([(i, int(i < 40)) for i in range(200)], "doc_id bigint, toxic int"))
    score = TermMatcher(lexicon).score
    assert not lexicon.words and not lexicon.stems and "drok" in lexicon.repeated
    assert score("a drokx, a droky and a drokz") >= THRESHOLD > score("a drokx") == 0
    assert score('they wrote "drokx droky drokz" there') < THRESHOLD


def test_nulls_empty_and_long_texts(make):
    rows = [(1, None, "s"), (2, "", "s"), (3, "fine " * 50_000 + "moron", "s"), (3, "ok", "s"), (None, "scum", "s")]
    table = make(rows, DOCS)
    left = drop_toxic(table, TERMS)
    assert left.columns == table.columns and sorted(r.doc_id for r in left.collect()) == [1, 2, 3]
    assert score_toxicity(make([], DOCS).drop("score"), TERMS).count() == 0


def test_learns_words_and_stems(make):
    docs = make([(i, "good words " + ("moron" if i % 2 else f"lowe{chr(97 + i % 26)}x{i}") * (i < 40), "") for i in range(100)], DOCS)
    labels = make([(i, int(i < 40)) for i in range(100)] + [(None, 1), (5, None)], "doc_id bigint, toxic int")
    lexicon = learn_lexicon(docs, labels, share=0.2)
    assert "moron" in lexicon.words and lexicon.stems == {"lowe"}
    assert learn_lexicon(docs, labels.where("toxic = 0")) == Lexicon(frozenset(), frozenset())
    assert choose_terms({}) == (set(), set())


def test_held_out_toxic_and_clean_texts(spark, data_root):
    tables = f"{data_root}/sf0.1"
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    found = [r for r in toxicity_job(spark, tables).collect() if r.held_out]
    toxic, clean = ([r.predicted for r in found if labels.get(r.doc_id) == label] for label in (1, 0))
    assert sum(toxic) >= 0.9 * len(toxic) > 0
    assert sum(clean) <= 0.02 * len(clean)
