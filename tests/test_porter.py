"""Porter stemmer: the paper's examples and the author's later revisions."""

import pytest

from moodflow.functions.porter import porter_stem

CASES = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "day": "dai", "relational": "relat",
    "conditional": "condit", "rational": "ration", "valenci": "valenc", "digitizer": "digit",
    "conformabli": "conform", "radicalli": "radic", "differentli": "differ", "vileli": "vile",
    "analogousli": "analog", "vietnamization": "vietnam", "predication": "predic",
    "operator": "oper", "feudalism": "feudal", "decisiveness": "decis", "hopefulness": "hope",
    "callousness": "callous", "formaliti": "formal", "sensitiviti": "sensit",
    "sensibiliti": "sensibl", "triplicate": "triplic", "formative": "form", "formalize": "formal",
    "electriciti": "electr", "electrical": "electr", "hopeful": "hope", "goodness": "good",
    "revival": "reviv", "allowance": "allow", "inference": "infer", "airliner": "airlin",
    "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens", "irritant": "irrit",
    "replacement": "replac", "adjustment": "adjust", "dependent": "depend", "adoption": "adopt",
    "homologou": "homolog", "communism": "commun", "activate": "activ", "angulariti": "angular",
    "homologous": "homolog", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
    "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll",
    "generalizations": "gener", "running": "run", "archaeology": "archaeolog",
}


@pytest.mark.parametrize("word,stem", sorted(CASES.items()))
def test_paper_examples(word, stem):
    assert porter_stem(word) == stem


def test_revisions_bli_and_logi():
    # Step 2 maps "bli" to "ble" (not "abli" to "able") and "logi" to "log".
    assert porter_stem("possibli") == "possibl"
    assert porter_stem("archaeologi") == "archaeolog"


def test_short_words_and_non_letters_are_left_alone():
    for w in ["a", "is", "as", "bob_x", "don't", "a:b"]:
        assert porter_stem(w) == w
    # Characters other than a-z are consonants.
    assert porter_stem("café") == "café"
