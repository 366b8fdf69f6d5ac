"""Personal data in texts: fixed formats, and further spans learned from weak labels.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
their formats. For looser candidates (names, street addresses, bank accounts,
keys and passwords, long numbers, spelled-out e-mail addresses, handles) several
labelers vote: format rules, gazetteers and the words nearby.
Expectation-maximisation estimates how reliable each labeler is from how often
votes occur together over the whole corpus, and a logistic model of span
features learns from the resulting probabilities. Only counts of vote and
feature patterns leave the executors.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelearn.llm.documents import read_documents
from tablelearn.session import stage

KINDS = ("email", "ip", "card", "phone", "account", "secret", "spelled", "handle", "address", "name", "number")
# Each pattern takes a whole run of characters at once and then looks for the rest, so no run is read twice.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++((?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_UPPER, _LOWER = "A-ZÀ-ÖØ-Þ", "a-zß-öø-ÿ"
# Candidates count only where no letter or digit comes before; checking that afterwards is faster than in the patterns.
_LOOSE = (
    ("account", re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")),
    ("secret", re.compile(r"\b[A-Za-z0-9_-]{16,}")),
    ("spelled", re.compile(r"\b[A-Za-z0-9._-]{2,40} ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{2,40} ?(?:\.|[\[(](?:dot|DOT)[\])]) ?[A-Za-z]{2,10}\b")),
    ("handle", re.compile(r"@(?<![._%+@-]@)[A-Za-z][A-Za-z0-9_]{2,30}\b")),
    ("address", re.compile(rf"[0-9]{{1,5}} (?:[{_UPPER}][{_LOWER}]+ ){{1,3}}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Drive|Boulevard|Court|Square)\b")),
    ("address", re.compile(rf"[{_UPPER}][{_LOWER}]+(?:straße|strasse|weg|platz|allee|gasse) [0-9]{{1,4}}\b")),
    ("address", re.compile(rf"(?:rue|Rue|boulevard|Boulevard|calle|Calle|avenida|Avenida|plaza|Plaza)(?: (?:de|del|des|du|la|las|los))* [{_UPPER}]\w+(?:,? [0-9]{{1,4}})?\b")),
    ("name", re.compile(rf"[{_UPPER}][{_LOWER}]+\.?(?: [{_UPPER}][{_LOWER}]+){{1,3}}\b")),
    ("number", re.compile(r"\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}(?![0-9A-Za-z])")),
)
_SPELLED_AT = re.compile(r"[\[(](?:at|AT)[\])]")
#: Words that announce contact or account details, credentials, people or places, in the corpus languages.
CUES = frozenset("""
    account address adresse api apikey auth call card cell clave contact contacto contraseña correo courriel dirección
    domicilio email fax habite iban key konto kontakt kennwort lives llave mail mobile mobil name nom nombre
    passport passwd password passwort patient phone pwd reach schlüssel secret signed ssn tel telefon telefono telephone
    teléfono téléphone token wohnt
""".split())
#: Forms of address before a person's name.
TITLES = frozenset("""
    Doctor Doña Dr Frau Herr Madame Mademoiselle Miss Mister Mlle Mme Monsieur Mr Mrs Ms Prof Professor Señor Señora Sr Sra
""".split())
#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("""
    Alejandro Alexander Ana Andreas Andrew Anna Anne Anthony Antonio Barbara Brigitte Camille Carlos Carmen Catherine
    Charles Charlotte Christian Christine Christopher Claudia Daniel David Diego Elena Elizabeth Emily Emma Fernando
    Francisco François Françoise Hans Heike Isabel Isabelle Jacques James Javier Jean Jennifer Jessica John Jorge Joseph
    José Juan Julia Julie Jürgen Karen Karin Karl Klaus Laura Linda Louis Lucía Luis Léa Manuel Marie Marta Martin Mary
    María Matthew Michael Michel Miguel Monika Nathalie Nicolas Olivier Pablo Patricia Patrick Paul Pedro Peter Petra
    Philippe Pierre Pilar Rafael Richard Robert Sabine Sandra Sarah Sophie Stefan Stéphane Susan Susanne Thomas Ursula
    Uwe William Wolfgang
""".split())
LABELERS = ("format", "grouping", "gazetteer", "cue", "neighbour")
FEATURES = ("intercept", "typical", "separators", "long", "cue", "neighbour", *KINDS[4:])
NO_OPINION, NO, YES = range(3)
EM_PASSES = 50


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def format_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of everything in one of the four fixed formats; kinds may overlap each other."""
    spans = []
    if "@" in text:
        spans += [(0, *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if "." in text:
        spans += [(1, *m.span()) for m in _IP.finditer(text)
                  if m[1] and all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _is_account(text: str) -> bool:
    """Whether the check digits of an international bank account number hold."""
    plain = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _opinions(kind: str, found: str, before: str) -> tuple[int, int, int] | None:
    """Votes by format, grouping and gazetteer on one candidate; None if it is no candidate after all."""
    vote = lambda holds: YES if holds else NO
    digits = sum(map(str.isdigit, found))
    if kind == "number":
        usual = re.search(r"\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}$|\d{3}-\d{2}-\d{4}$", found)
        return vote(9 <= digits <= 15 and any(c in " ().-" for c in found[1:-1])), vote(usual), NO_OPINION
    if kind == "account":
        return vote(_is_account(found)), vote(" " in found), NO_OPINION
    if kind == "secret":
        # Random strings change between letters and digits all the time; words with a number attached do not.
        changes = len(re.findall(r"[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])", found))
        return (vote(changes >= 4), vote(re.search(r"[=:]\s*[\"']?$", before)), NO_OPINION) if changes else None
    if kind == "address":
        return vote(digits), NO_OPINION, NO_OPINION
    if kind == "name":
        first, second = (found.replace(".", "").split() + [""])[:2]
        if first not in TITLES and first not in GIVEN_NAMES:
            return None
        return vote(first in TITLES), NO_OPINION, vote(first in GIVEN_NAMES or second in GIVEN_NAMES)
    return vote(kind == "spelled"), NO_OPINION, NO_OPINION


def loose_candidates(text: str, taken: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int, int, int]]:
    """(kind, start, end, votes, features) of candidates outside ``taken`` and each other; votes are digits to base 3."""
    fixed = bytearray(len(text))
    for _, a, b in taken:
        fixed[a:b] = b"\1" * (b - a)
    covered = bytearray(fixed)
    for kind, pattern in _LOOSE:
        if kind == "handle" and "@" not in text or kind == "spelled" and not _SPELLED_AT.search(text):
            continue
        for m in pattern.finditer(text):
            a, b = m.span()
            before = text[max(0, a - 40):a]
            opinions = None if before[-1:].isalnum() or 1 in covered[a:b] else _opinions(kind, m[0], before)
            if opinions is None:
                continue
            covered[a:b] = b"\1" * (b - a)
            words = re.findall(r"[^\W\d_]+", before.lower())[-4:]
            cue, neighbour = any(w in CUES for w in words), 1 in fixed[max(0, a - 60):b + 60]
            votes = (*opinions, YES if cue else NO_OPINION if kind != "number" and words else NO, YES if neighbour else NO_OPINION)
            features = (opinions[0] == YES, any(c in " ().-" for c in m[0][1:-1]), b - a > 19, cue, neighbour,
                        *(kind == k for k in KINDS[4:]))
            yield (KINDS.index(kind), a, b, sum(v * 3**i for i, v in enumerate(votes)), sum(f << i for i, f in enumerate(features)))


def vote_probabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Probability that spans with each vote pattern are personal data, by EM over labeler reliabilities."""
    table = np.stack([votes // 3**i % 3 for i in range(len(LABELERS))], axis=1)
    yes = (table == 2).sum(axis=1)
    belief = np.where(yes >= 2, 0.9, np.where(yes == 1, 0.3, 0.05))
    for _ in range(EM_PASSES):
        prior = np.clip((belief * counts).sum() / counts.sum(), 1e-4, 1 - 1e-4)
        odds = np.full(len(votes), np.log(prior / (1 - prior)))
        for i in range(len(LABELERS)):
            for vote in (1, 2):
                here = table[:, i] == vote
                said = [((w * counts * here).sum() + p) / ((w * counts * (table[:, i] > 0)).sum() + 2)
                        for w, p in ((belief, 1.2 if vote == 2 else 0.8), (1 - belief, 0.8 if vote == 2 else 1.2))]
                odds += here * np.log(said[0] / said[1])
        belief = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return belief


def fit_spans(features: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic model of soft labels, by Newton steps over feature patterns."""
    x = np.c_[np.ones(len(features)), *[features >> i & 1 for i in range(len(FEATURES) - 1)]]
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (target - p)) - weights
        weights += np.linalg.solve((x.T * (counts * p * (1 - p))) @ x + np.eye(len(weights)), slope)
    return weights


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in characters, end exclusive) of every row.

    Spans in a fixed format are always reported; learned ones when the model gives
    them more than ``least``, and they never overlap the others. Null texts are
    empty. Repeated rows are reported as often as they come.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.struct([(c, pa.int32()) for c in ("kind", "start", "end", "votes", "features")])
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                text = text.as_py() or ""
                fixed = format_spans(text)
                found = [(*span, -1, -1) for span in fixed] + list(loose_candidates(text, fixed))
                rows.append([dict(zip(("kind", "start", "end", "votes", "features"), f)) for f in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(kind))], ["doc_id", "found"])

    found = stage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id bigint, found array<struct<kind:int,start:int,end:int,votes:int,features:int>>"), "personal-data")
    # At most 3^5 vote patterns times 2^5 feature patterns of each kind come back.
    patterns = (found.select(F.explode("found").alias("f")).where("f.votes >= 0")
                .groupBy("f.votes", "f.features").agg(F.count("*").alias("n")).toPandas())
    accepted = []
    if len(patterns):
        counts, features = patterns["n"].to_numpy(float), patterns["features"].to_numpy()
        weights = fit_spans(features, vote_probabilities(patterns["votes"].to_numpy(), counts), counts)
        scores = weights[0] + sum(w * (features >> i & 1) for i, w in enumerate(weights[1:]))
        accepted = sorted({int(f) for f, s in zip(features, scores) if 1 / (1 + np.exp(-s)) > least})
    keep = lambda f: (f["votes"] < 0) | (f["features"].isin(accepted) if accepted else F.lit(False))
    return found.select("doc_id", F.array_sort(F.transform(F.filter("found", keep), lambda f: F.struct(
        f["kind"].alias("kind"), f["start"].alias("start"), f["end"].alias("end")))).alias("spans"))


def personal_data_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and places of personal data in every document of the corpus."""
    names = F.array(*[F.lit(k) for k in KINDS])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
    of = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("bigint")
    return find_personal_data(read_documents(spark, base_dir)).select(
        "doc_id", *[of(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:4])],
        F.sha2(written(F.filter("spans", lambda s: s["kind"] < 4)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
