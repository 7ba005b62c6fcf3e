"""Porter (1980) suffix stripping as native Spark expressions.

The stemmer follows "An algorithm for suffix stripping" with the variations
found in the author's widely used C and Java versions of the algorithm:

* words of one or two letters are returned unchanged;
* step 2 rewrites ``bli`` to ``ble`` (in place of ``abli`` to ``able``) and
  adds ``logi`` to ``log``;
* within each rule list the first suffix that matches ends the step, even
  when its condition on the measure fails.

Design: each step is one ``transform`` over an array of
``struct<o: original, w: current word>``, and steps are nested so every step
reads the previous step's result once. That keeps the expression tree linear
in the number of steps (no common-subexpression blow-up) and lets a whole
document's tokens be stemmed in place, with no explode, shuffle or join.
Regular expressions are only evaluated inside the branch whose suffix
matched, so most tokens cost a handful of ``endswith`` tests per step.

Letter classes use a *marked* copy of the word in which every ``y`` that is a
consonant is upper-cased to ``Y``. In the marked word the vowels are exactly
``[aeiouy]`` and everything else is a consonant. A ``y`` is a consonant at the
start of a word or after a vowel, so marking a prefix equals the prefix of
the marked word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VOWEL = "[aeiouy]"
CONSONANT = "[^aeiouy]"
VC = VOWEL + CONSONANT

# Step 2 rewrites (measure > 0), in the order they are tried.
STEP2_RULES = [
    ("ational", "ate"), ("tional", "tion"), ("enci", "ence"), ("anci", "ance"),
    ("izer", "ize"), ("bli", "ble"), ("alli", "al"), ("entli", "ent"),
    ("eli", "e"), ("ousli", "ous"), ("ization", "ize"), ("ation", "ate"),
    ("ator", "ate"), ("alism", "al"), ("iveness", "ive"), ("fulness", "ful"),
    ("ousness", "ous"), ("aliti", "al"), ("iviti", "ive"), ("biliti", "ble"),
    ("logi", "log"),
]

# Step 3 rewrites (measure > 0), in the order they are tried.
STEP3_RULES = [
    ("icate", "ic"), ("ative", ""), ("alize", "al"), ("iciti", "ic"),
    ("ical", "ic"), ("ful", ""), ("ness", ""),
]

# Step 4 suffixes removed when the measure is above 1, in the order they are
# tried; "ion" only matches after "s" or "t".
STEP4_SUFFIXES = [
    "al", "ance", "ence", "er", "ic", "able", "ible", "ant", "ement", "ment",
    "ent", "ion", "ou", "ism", "ate", "iti", "ous", "ive", "ize",
]


def _marked(w: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(w, "^y", "Y"), "([aeiouy])y", "$1Y")


def _drop(w: Column, n) -> Column:
    return w.substr(F.lit(1), F.length(w) - n)


def _measure(marked: Column) -> Column:
    """Number of vowel-consonant sequences (Porter's *m*)."""
    return F.regexp_count(marked, F.lit(VC))


def _has_vowel(marked: Column) -> Column:
    return marked.rlike(VOWEL)


def _node(o: Column, w: Column, **extra: Column) -> Column:
    fields = [o.alias("o"), w.alias("w")]
    fields += [v.alias(k) for k, v in extra.items()]
    return F.struct(*fields)


def _step1a(s: Column) -> Column:
    w = s["w"]
    nw = (
        F.when(w.endswith("sses"), _drop(w, 2))
        .when(w.endswith("ies"), _drop(w, 2))
        .when(w.endswith("ss"), w)
        .when(w.endswith("s"), _drop(w, 1))
        .otherwise(w)
    )
    return _node(s["o"], nw)


def _step1b_cut(s: Column) -> Column:
    """Decide how many letters step 1b removes: 1 for eed->ee, 2 for ed and
    3 for ing (the latter two then need the repair rules)."""
    w = s["w"]
    cut = (
        F.when(
            w.endswith("eed"),
            F.when(_measure(_drop(_marked(w), 3)) > 0, F.lit(1)).otherwise(F.lit(0)),
        )
        .when(w.endswith("ed") & _has_vowel(_drop(_marked(w), 2)), F.lit(2))
        .when(w.endswith("ing") & _has_vowel(_drop(_marked(w), 3)), F.lit(3))
        .otherwise(F.lit(0))
    )
    return _node(s["o"], w, cut=cut)


def _step1b_repair(s: Column) -> Column:
    cut = s["cut"]
    st = _drop(s["w"], cut)
    last = F.substring(st, -1, 1)
    double = (F.length(st) >= 2) & (last == F.substring(st, -2, 1)) & _marked(st).rlike(
        CONSONANT + "$"
    )
    repaired = (
        F.when(st.endswith("at") | st.endswith("bl") | st.endswith("iz"), F.concat(st, F.lit("e")))
        .when(double, F.when(last.isin("l", "s", "z"), st).otherwise(_drop(st, 1)))
        .when(
            _marked(st).rlike("^[^aeiouy]+[aeiouy][^aeiouywxY]$"),
            F.concat(st, F.lit("e")),
        )
        .otherwise(st)
    )
    return _node(s["o"], F.when(cut >= 2, repaired).otherwise(st))


def _step1c(s: Column) -> Column:
    w = s["w"]
    nw = F.when(
        w.endswith("y") & _has_vowel(_drop(_marked(w), 1)),
        F.concat(_drop(w, 1), F.lit("i")),
    ).otherwise(w)
    return _node(s["o"], nw)


def _rewrite(s: Column, rules, min_measure: int) -> Column:
    w = s["w"]
    chain = None
    for suffix, replacement in rules:
        stem = _drop(w, len(suffix))
        value = F.when(
            _measure(_drop(_marked(w), len(suffix))) > min_measure,
            F.concat(stem, F.lit(replacement)),
        ).otherwise(w)
        chain = F.when(w.endswith(suffix), value) if chain is None else chain.when(
            w.endswith(suffix), value
        )
    return _node(s["o"], chain.otherwise(w))


def _step4(s: Column) -> Column:
    w = s["w"]
    chain = None
    for suffix in STEP4_SUFFIXES:
        matches = w.endswith(suffix)
        if suffix == "ion":
            matches = w.endswith("sion") | w.endswith("tion")
        value = F.when(
            _measure(_drop(_marked(w), len(suffix))) > 1, _drop(w, len(suffix))
        ).otherwise(w)
        chain = F.when(matches, value) if chain is None else chain.when(matches, value)
    return _node(s["o"], chain.otherwise(w))


def _step5a_mark(s: Column) -> Column:
    w = s["w"]
    return _node(s["o"], w, mk=F.when(w.endswith("e"), _marked(w)))


def _step5a(s: Column) -> Column:
    w, mk = s["w"], s["mk"]
    m = _measure(mk)
    cvc_before_e = _drop(mk, 1).rlike("[^aeiouy][aeiouy][^aeiouywxY]$")
    remove = mk.isNotNull() & ((m > 1) | ((m == 1) & ~cvc_before_e))
    return _node(s["o"], F.when(remove, _drop(w, 1)).otherwise(w))


def _step5b(s: Column) -> Column:
    w = s["w"]
    nw = F.when(
        w.endswith("ll") & (_measure(_marked(w)) > 1), _drop(w, 1)
    ).otherwise(w)
    return _node(s["o"], nw)


_STEPS = [
    _step1a,
    _step1b_cut,
    _step1b_repair,
    _step1c,
    lambda s: _rewrite(s, STEP2_RULES, 0),
    lambda s: _rewrite(s, STEP3_RULES, 0),
    _step4,
    _step5a_mark,
    _step5a,
    _step5b,
]


def stem_tokens(tokens: Column) -> Column:
    """Stem every element of an ``array<string>`` of lower-case a-z words,
    keeping order and length."""
    arr = F.transform(tokens, lambda t: _node(t, t))
    for step in _STEPS:
        arr = F.transform(arr, step)
    return F.transform(arr, lambda s: F.when(F.length(s["o"]) > 2, s["w"]).otherwise(s["o"]))


def stem(term: Column) -> Column:
    """Stem a single lower-case a-z word."""
    return F.element_at(stem_tokens(F.array(term)), 1)
