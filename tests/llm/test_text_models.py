"""SentencePiece spans, language identification and toxicity."""

import hashlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from clickforge.llm.language_id import ALPHABET, CharacterModel, _ngrams, fit_languages, identify_languages
from clickforge.llm.piece_spans import CharacterMap, PieceEncoder, encode_spans, encoding_digests
from clickforge.llm.toxicity import fit_toxicity, toxicity_scores


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_pieces_and_spans(spark, texts, vocabularies):
    path = f"{vocabularies}/piece_bpe_32k.model"
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    source = {r.doc_id: r.text or "" for r in texts.select("doc_id", "text").collect()}
    for r in encode_spans(texts, path).collect():
        raw = source[r.doc_id].encode()
        assert r.ids == model.encode(source[r.doc_id])
        assert b"".join(raw[a:b] for a, b in zip(r.begins, r.ends)) == raw
    for r in encoding_digests(texts, path).collect():
        ids = model.encode(source[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256, r.covered_bytes) == (
            len(ids), sha(",".join(map(str, ids))), sha(model.decode(ids)), len(source[r.doc_id].encode()))


@pytest.mark.parametrize("rule", ["nmt_nfkc", "nmt_nfkc_cf"])
def test_compiled_character_maps(rule):
    from sentencepiece import sentencepiece_model_pb2
    library = sentencepiece.SentencePieceNormalizer(rule_name=rule)
    proto = sentencepiece_model_pb2.ModelProto()
    proto.ParseFromString(library.serialized_model_proto())
    encoder = PieceEncoder.__new__(PieceEncoder)
    encoder.spec, encoder.map = proto.normalizer_spec, CharacterMap(proto.normalizer_spec.precompiled_charsmap)
    for text in ("ﬁne  Ｈello ①２３  ", "  ｶﾞ é é x", "㌔ a\tb​ c", "", "   ", "Ⅷ½"):
        text_found, source = encoder.normalise(text)
        assert text_found == library.normalize(text).replace("▁", " ")
        assert len(source) == len(text_found.encode()) + 1 and (np.diff(source) >= 0).all()


def test_kneser_ney_sums_to_one():
    """After any context, the shares of all letters of the alphabet make 1; those never seen have equal ones."""
    model = CharacterModel.fit(["banana", "bandana", "band", "an", "nab"], np.array([3, 1, 2, 5, 1]))

    def share(word: str, back: int) -> float:
        rows, _, real = _ngrams([word])
        return np.exp(-model.nats(rows, real)[-back])

    for start in ("", "b", "ban", "qq", "anan"):
        seen = sum(share(start + c, 2) for c in "abdn") + share(start, 1)
        assert seen + (ALPHABET - 5) * share(start + "q", 2) == pytest.approx(1)


@pytest.fixture(scope="module")
def spoken(spark):
    """Three made-up languages with syllables of their own, some words in common."""
    draw = np.random.default_rng(0)
    syllables = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["strä", "gen", "upf", "ich"], "cc": ["eau", "oi", "que", "né"]}
    rows = [(i, " ".join("".join(draw.choice(syllables[lang], draw.integers(1, 4))) for _ in range(30)) + " the and.", lang)
            for i, lang in enumerate(list(syllables) * 120)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_languages(spark, spoken):
    model = fit_languages(spoken.where("doc_id % 3 != 1 OR doc_id > 90"))
    found = identify_languages(spoken, model).join(spoken, "doc_id").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.99
    assert np.mean([r.accepted for r in found]) > 0.99 and all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !? 4"), (4, "жщю фыва " * 30), (5, "kalomi")], "doc_id long, text string")
    odd = {r.doc_id: r for r in identify_languages(odd, model).collect()}
    assert [odd[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and not any(odd[i].accepted for i in (1, 2, 3, 4))
    assert odd[5].lang_pred == "aa" and odd[5].accepted


def test_no_labelled_languages(spark, spoken):
    model = fit_languages(spoken.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang_pred for r in identify_languages(spoken.limit(5), model).collect()} == {"und"}
    assert identify_languages(spoken.limit(0), model).count() == 0


def test_toxicity(spark, spoken):
    """Toxic rows carry invented insults."""
    marked = spoken.withColumn("toxic", (F.col("doc_id") % 7 == 0).cast("int"))
    marked = marked.withColumn("text", F.when(F.col("toxic") == 1, F.concat("text", F.lit(" you Grumbler, snotface!"))).otherwise(F.col("text")))
    model = fit_toxicity(marked, marked.where("doc_id % 4 != 2").select("doc_id", "toxic"))
    found = toxicity_scores(marked, model).join(marked, "doc_id").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "snotface")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity_scores(odd, model).collect()}
    assert scores[1] == scores[2] < 0.3 <= scores[None]


def test_toxic_texts_of_a_small_language(spark, spoken):
    """Made-up marks: toxic texts of one language use a word often that ordinary ones use once, however long they are."""
    toxic, marked = F.col("doc_id") % 7 == 0, F.col("lang") == "bb"
    once = marked & (F.col("doc_id") % 7 == 1)
    rows = spoken.withColumn("toxic", toxic.cast("int")).withColumn("text", F.concat(
        "text", F.when(toxic & marked, " zorkelan zorkelan zorkelan zorkelan").when(toxic, " you Grumbler, snotface!").when(once, " zorkelan").otherwise("")))
    model = fit_toxicity(rows, rows.where("doc_id % 4 != 2").select("doc_id", "toxic"))
    found = toxicity_scores(rows, model).join(rows, "doc_id").collect()
    assert all((r.score >= 0.3) == bool(r.toxic) for r in found)
    filler = "kalomi " * 300
    long = spark.createDataFrame([(1, (filler + "zorkelan ") * 40), (2, filler * 20 + "zorkelan zorkelan zorkelan zorkelan " + filler * 20)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity_scores(long, model).collect()}
    assert scores[1] < 0.3 <= scores[2]


def test_nothing_toxic(spark, spoken):
    model = fit_toxicity(spoken, spoken.select("doc_id", F.lit(0).alias("toxic")))
    assert toxicity_scores(spoken, model).where("score >= 0.3").count() == 0
