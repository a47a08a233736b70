"""Porter (1980) stems of words from the paper and other well-known cases."""

from epistle.functions.porter import stem_tokens

# Full-algorithm stems.
EXPECTED = {
    "caresses": "caress", "ponies": "poni", "ties": "ti", "caress": "caress", "cats": "cat",
    "feed": "feed", "agreed": "agre", "plastered": "plaster", "bled": "bled", "motoring": "motor",
    "sing": "sing", "conflated": "conflat", "troubled": "troubl", "sized": "size", "hopping": "hop",
    "tanned": "tan", "falling": "fall", "hissing": "hiss", "fizzed": "fizz", "failing": "fail",
    "filing": "file", "happy": "happi", "sky": "sky", "relational": "relat", "conditional": "condit",
    "rational": "ration", "generalizations": "gener", "oscillators": "oscil", "replacement": "replac",
    "adjustment": "adjust", "dependent": "depend", "adoption": "adopt", "communism": "commun",
    "activate": "activ", "effective": "effect", "bowdlerize": "bowdler", "probate": "probat",
    "rate": "rate", "cease": "ceas", "controll": "control", "roll": "roll", "goodness": "good",
    "hopeful": "hope", "revival": "reviv", "allowance": "allow", "inference": "infer",
    "airliner": "airlin", "gyroscopic": "gyroscop", "adjustable": "adjust", "defensible": "defens",
    "irritant": "irrit", "homologou": "homolog", "angulariti": "angular", "agreement": "agreement",
    "is": "is", "a": "a", "10-k": "10-k", "d.c": "d.c", "syzygy": "syzygi",
}


def test_porter_examples(spark):
    df = spark.createDataFrame([(w,) for w in EXPECTED], "token string")
    got = {r.token: r.stem for r in stem_tokens(df).collect()}
    assert got == EXPECTED
