"""Toxicity of texts by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, reporting or other.  Small
transducers, each of which handles one thing, are composed into a single machine that
reads a clause and names the abusive pattern in it, such as an insult aimed at someone,
or one that is denied or only reported.  Insults differ by language and fashion, so
that list is learned from labelled texts, and so is how reliably each pattern marks a
toxic text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from windmark.llm.common import read_table

# Training reads at most about this many labelled texts of each kind.
TOXIC_TEXTS, CLEAN_TEXTS = 1500, 4500
THRESHOLD = 0.3
CACHED_WORDS = 400_000

WORD = re.compile(r"[^\W\d_]+")
CLAUSE = re.compile(r"[^.!?;:\n]+")
STEMS = (4, 5, 6)
# A learned insult turns up in this many different surroundings, and in this share of
# toxic texts, and is this many times rarer in clean texts, where a fraction of a use is
# added to those seen, as none may be chance.
LEAST_CONTEXTS, LEAST_SHARE, RARER, UNSEEN = 6, 0.01, 100, 0.25

# Closed word classes in English, German, French and Spanish.
TARGETS = frozenset("""you your yourself he she they him her them his their people everyone
    du dich dir dein deine ihr euch er sie ihn ihm ihnen tu toi te ton vous votre il elle ils elles lui
    tú ti tu tus usted ustedes él ella ellos ellas vosotros""".split())
NEGATIONS = frozenset("not no never nobody isn aren don nicht kein keine nie niemals pas jamais aucun nunca jamás ningún".split())
REPORTS = frozenset("""said says wrote writes claimed called quoted reported sagte sagt schrieb nannte behauptete
    dit disait écrit appelé dijo dice escribió llamó""".split())
THREATS = frozenset("""kill murder hurt stab shoot strangle töten umbringen verprügeln erschießen
    tuer frapper égorger matar golpear apuñalar""".split())

# One transducer: (state, symbol) to (next state, symbol passed on).  Pairs not listed
# keep the state and pass the symbol on.  "$" ends a clause.
Transducer = dict[tuple[str, str], tuple[str, str]]
ABUSE = ("insult", "threat")


def _reported() -> Transducer:
    """Marks abuse that follows a reporting verb."""
    marked = {("said", abuse): ("said", f"reported {abuse}") for abuse in ABUSE}
    return {("", "report"): ("said", "other"), ("said", "$"): ("", "$"), **marked}


def _negated() -> Transducer:
    """Marks abuse among the three words after a negation."""
    steps: Transducer = {}
    for state in ("", "1", "2", "3"):
        steps[state, "negation"] = ("3", "other")
        steps[state, "$"] = ("", "$")
        if state:
            after = {"3": "2", "2": "1", "1": ""}[state]
            for symbol in (*ABUSE, *(f"reported {a}" for a in ABUSE)):
                steps[state, symbol] = (after, f"denied {symbol}")
            for symbol in ("other", "target"):
                steps[state, symbol] = (after, symbol)
    return steps


def _targeted() -> Transducer:
    """Holds abuse back until the clause shows whether it is aimed at someone."""
    forms = [f"{denied}{reported}{abuse}" for denied in ("", "denied ") for reported in ("", "reported ") for abuse in ABUSE]
    steps: Transducer = {("", "target"): ("aimed", "other"), ("aimed", "$"): ("", "$")}
    for form in forms:
        steps["", form] = (form, "other")
        steps["aimed", form] = ("aimed", f"aimed {form}")
        steps[form, "target"] = ("aimed", f"aimed {form}")
        steps[form, "$"] = ("", form)
        steps.update({(form, other): (form, other) for other in forms})
    return steps


def _insult() -> Transducer:
    """Accepts insults, aimed or not, as patterns of their own."""
    forms = [f"{aimed}{denied}{reported}insult" for aimed in ("", "aimed ") for denied in ("", "denied ")
             for reported in ("", "reported ")]
    return {("", form): ("", f"={form}") for form in forms}


def _threat() -> Transducer:
    """Accepts threats only if they are aimed at someone."""
    forms = [f"aimed {denied}{reported}threat" for denied in ("", "denied ") for reported in ("", "reported ")]
    return {("", form): ("", f"={form}") for form in forms}


def compose(chain: list[Transducer], alphabet: tuple[str, ...]) -> dict[tuple, tuple]:
    """One transducer that does what those of ``chain`` do one after another."""
    start = ("",) * len(chain)
    table, work = {}, [start]
    while work:
        states = work.pop()
        for symbol in alphabet:
            if (states, symbol) in table:
                continue
            passed, after = symbol, []
            for state, transducer in zip(states, chain):
                state, passed = transducer.get((state, passed), (state, passed))
                after.append(state)
            table[states, symbol] = (tuple(after), passed)
            work.append(tuple(after))
    return table


SYMBOLS = ("other", "insult", "threat", "target", "negation", "report", "$")
GRAMMAR = compose([_reported(), _negated(), _targeted(), _insult(), _threat()], SYMBOLS)
DISTANCE = compose([_reported(), _negated()], SYMBOLS)


def prior_weight(pattern: str) -> float:
    """How likely a text with this pattern is toxic, before any labels are seen."""
    weight = 0.9 if pattern.startswith("aimed") else 0.7
    return weight * (0.5 if "denied" in pattern else 1) * (0.6 if "reported" in pattern else 1)


def word_forms(word: str) -> Iterator[str]:
    """What an entry of the insult list may look like: the whole word, or its first letters."""
    yield f"{word}$"
    for n in STEMS:
        if len(word) > n:
            yield word[:n]


def stated_words(text: str) -> set[str]:
    """The words of a lower-case text that it uses itself somewhere, neither denied nor only reported."""
    stated = set()
    for clause in CLAUSE.findall(text):
        states = ("", "")
        for word in WORD.findall(clause):
            if DISTANCE[states, "insult"][1] == "insult":
                stated.add(word)
            states, _ = DISTANCE[states, "negation" if word in NEGATIONS else "report" if word in REPORTS else "other"]
    return stated


def learn_insults(texts: Iterator[tuple[str, int]]) -> frozenset[str]:
    """Words and stems that mark toxic texts, from ``(text, toxic)`` pairs.

    Only stated words count, as clean texts may well deny or quote an insult.
    Different surroundings are counted, not occurrences, so copies of one text do not
    make its words insults.  Of stems of one word, the shortest that will do is kept.
    """
    surroundings, held, number = defaultdict(set), (Counter(), Counter()), [0, 0]
    for text, toxic in texts:
        text = text.lower()
        words = WORD.findall(text)
        number[toxic] += 1
        held[toxic].update({form for word in stated_words(text) for form in word_forms(word)})
        if toxic:
            for before, word, after in zip(["", *words[:-1]], words, [*words[1:], ""]):
                for form in word_forms(word):
                    surroundings[form].add(hash((before, after)))
    clean, toxic = (held[i] for i in (0, 1))
    good = {form for form, seen in surroundings.items()
            if len(seen) >= LEAST_CONTEXTS and toxic[form] >= max(3, LEAST_SHARE * number[1])
            and (clean[form] + UNSEEN) * number[1] * RARER <= toxic[form] * max(1, number[0])}
    shorter = lambda form: any(form[:n] in good for n in STEMS if n < len(form))
    return frozenset(form for form in good if not shorter(form))


def clause_patterns(insults: frozenset[str]) -> Callable[[str], set[str]]:
    """A function giving the abusive patterns in a text's clauses."""
    harmless: set[str] = set()

    def symbol(word: str) -> str:
        if any(form in insults for form in word_forms(word)):
            return "insult"
        return next((name for name, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS),
                                              ("report", REPORTS)) if word in words), "other")

    def patterns(text: str) -> set[str]:
        text = text.lower()
        # Most texts hold no abusive word; that is settled once for each distinct word.
        new = set(text.split()).difference(harmless)
        abusive = {token for token in new if any(symbol(word) in ABUSE for word in WORD.findall(token))}
        if len(harmless) > CACHED_WORDS:
            harmless.clear()
        harmless.update(new - abusive)
        if not abusive:
            return set()
        found, states = set(), ("",) * 5
        for clause in CLAUSE.findall(text):
            symbols = [symbol(word) for word in WORD.findall(clause)]
            if not any(s in ABUSE for s in symbols):
                continue
            for s in (*symbols, "$"):
                states, passed = GRAMMAR[states, s]
                if passed[0] == "=":
                    found.add(passed[1:])
        return found

    return patterns


def patterns_udf(insults: frozenset[str]) -> Callable[..., Column]:
    """Column function: text to the array of its abusive patterns; empty for a null text."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        patterns = clause_patterns(insults)
        for texts in batches:
            yield pa.array((sorted(patterns(t.as_py() or "")) for t in texts), pa.list_(pa.string()))

    return F.arrow_udf(find, "array<string>")


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of at most about TOXIC_TEXTS and CLEAN_TEXTS whole texts, chosen by a hash of their id."""
    usable = labels.where("toxic in (0, 1) and doc_id is not null")
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    spread = 1 << 30
    share = lambda toxic, most: min(spread, int(spread * most / max(1, sizes.get(toxic, 0))))
    limit = F.when(F.col("toxic") == 1, share(1, TOXIC_TEXTS)).otherwise(share(0, CLEAN_TEXTS))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(spread)) < limit).select("doc_id", "toxic")
    return docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[str], Column]:
    """A function from a text column's name to the score, 0 to 1, learned from labelled documents.

    Each pattern in a text is taken as independent evidence.  Texts without one, also
    null and empty ones, get the share of toxic texts among such.
    """
    sample = labelled_sample(docs, labels)
    insults = learn_insults((r.text, r.toxic) for r in sample.toLocalIterator())
    find = patterns_udf(insults)
    seen = (sample.select("toxic", find("text").alias("patterns"))
            .select("toxic", F.explode(F.when(F.size("patterns") > 0, F.col("patterns")).otherwise(F.array(F.lit("")))).alias("p"))
            .groupBy("p").agg(F.sum("toxic").alias("toxic"), F.count("*").alias("texts")).collect())
    counts = {r.p: (r.toxic, r.texts) for r in seen}
    patterns = {passed[1:] for _, passed in GRAMMAR.values() if passed[0] == "="}
    held = lambda pattern, prior, strength: (
        (counts.get(pattern, (0, 0))[0] + strength * prior) / (counts.get(pattern, (0, 0))[1] + strength))
    # Toxic texts are sampled more densely than clean ones; the small floor stays well below any verdict.
    nothing = min(held("", 0.05, 20), 0.2)
    doubts = F.create_map(*[F.lit(x) for p in sorted(patterns) for x in (p, 1 - held(p, prior_weight(p), 4))])

    def score(text: str) -> Column:
        none_holds = F.aggregate(find(text), F.lit(1.0 - nothing), lambda doubt, p: doubt * doubts[p])
        return F.round(1 - none_holds, 6)

    return score


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity; a quarter of the ids is kept out of training."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    score = toxicity_scorer(docs, labels.where(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
