"""Personal data in texts, plain or disguised, with exact source positions.

Plain identifiers are found by four detectors: e-mail addresses, IPv4 addresses,
payment card numbers and phone numbers. Then small transducers rewrite common
disguises - look-alike and full-width letters, digits spelled as words, "(at)" and
"[dot]" - while recording where each rewritten character came from. The same detectors run
on the rewritten text and their finds are mapped back to source characters.

Positions count code points, ends are exclusive. Finds of one kind never overlap; plain
ones take precedence. A null text counts as empty, repeated rows are searched one by one,
and an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from certwatch.llm.textbytes import pieces

KINDS = ("email", "ip", "card", "phone")

Span = tuple[int, int]

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    # From each @ with a domain, back over the local part: linear however long the run is.
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _ips(text: str) -> Iterator[Span]:
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in match[0].split(".")):
            yield match.span()


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _cards(text: str) -> Iterator[Span]:
    for match in _CARD.finditer(text):
        if match.end() - match.start() < 40 and 12 <= len(digits := _digits(match[0])) <= 19 and luhn(digits):
            yield match.span()


def _phones(text: str) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            yield match.span()


_DETECTORS: dict[str, Callable[[str], Iterator[Span]]] = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones}


def detect(text: str) -> dict[str, list[Span]]:
    """Plain identifiers of each kind, left to right."""
    return {kind: list(find(text)) for kind, find in _DETECTORS.items()}


#: Cyrillic and Greek letters that look like the Latin ones below them.
_LOOK_ALIKE = dict(zip("аеорсухіјѕԁԛԝАВЕКМНОРСТХІЈЅοαρνΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "aeopcyxijsdqwABEKMHOPCTXIJSoapvABEZHIKMNOPTYX", strict=True))
#: The digits from 0 to 9 in English, German, French and Spanish.
_DIGITS_SPELLED = """
zero one two three four five six seven eight nine
null eins zwei drei vier fünf sechs sieben acht neun
zéro un deux trois quatre cinq six sept huit neuf
cero uno dos tres cuatro cinco seis siete ocho nueve"""
_DIGIT_WORDS = {word: str(digit) for line in _DIGITS_SPELLED.split("\n")[1:] for digit, word in enumerate(line.split())}
#: The same languages' words for a dot and a plus sign.
_DOT, _PLUS = "(?:dot|punkt|point|punto)", "(?:plus|más)"
_WORD = "(?:" + "|".join(_DIGIT_WORDS) + ")"
#: Up to two more digits of a group.
_MORE = rf"(?:[ -]{_WORD}\b){{0,2}}"
_ENDINGS = """com net org edu gov mil int info biz mobi aero coop asia tel xyz dev
ac ad ae af ag ai al ao aq ar au aw ax az ba bb bd bf bg bh bi bj bm bn bo br bs bt bv bw bz ca cc cd cf cg ch ci ck cl cm cn co cr cu cv cw cx cy cz
de dj dk dm dz ec ee eg er es et eu fi fj fk fm fo fr ga gb gd ge gf gg gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im io iq ir
je jm jo jp ke kg kh ki km kn kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx mz na nc ne nf
ng ni nl np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh si sj sk sl sm sn sr ss st su sv sx sy sz
tc td tf tg th tj tk tl tm tn tr tt tv tw tz ua ug uk uy uz va vc ve vg vi vn vu wf ws ye yt za zm zw"""
#: Endings that are English words too: "look at the dot in the middle" is no address.
_WORD_ENDINGS = "am as at be by do in is it me my no so to us name pro cat jobs museum travel app blog cloud online shop site store tech"
_CHAIN = r"(?:[A-Za-z0-9-]+ dot ){1,4}"
_ADDRESS = rf"(?i:{_CHAIN}(?:{'|'.join(_ENDINGS.split())})\b|(?!(?:the|an?|this|that|each|every|any|one) dot ){_CHAIN}(?:{'|'.join(_WORD_ENDINGS.split())})\b)"
#: A disguise is one of: at in brackets, or before words joined by dot that end like a domain; dot in brackets or between words,
#: which shows nothing unless an at or numbers stand before it; at least seven spelled digits, or
#: four groups of them joined by dot; a full-width or look-alike character.
_DISGUISE = re.compile(
    rf"(?P<at> ?[(\[{{<] ?(?i:at|ät|arroba|arobase) ?[)\]}}>] ?| (?i:at) (?={_ADDRESS}))"
    rf"|(?P<dot> ?[(\[{{<] ?(?i:{_DOT}) ?[)\]}}>] ?|(?<=[A-Za-z0-9]) (?i:dot) (?=[A-Za-z0-9]))"
    rf"|(?P<digits>(?i:(?:\b{_PLUS} )?\b{_WORD}\b(?:(?:(?:[ -]| {_DOT} ){_WORD}\b){{6,}}|{_MORE}(?: {_DOT} {_WORD}\b{_MORE}){{3}})))"
    rf"|(?P<wide>[\uff01-\uff5e])|(?P<alike>[{''.join(_LOOK_ALIKE)}])"
)
_SPELLED = re.compile(rf"(?i)(?P<plus>{_PLUS})|(?P<dot>{_DOT})|\b{_WORD}\b")


def _rewritten(match: re.Match) -> list[tuple[str, int, int]]:
    """The characters a disguise stands for, each with the source range it came from."""
    kind, (start, end) = match.lastgroup, match.span()
    if kind == "digits":
        symbols = {"plus": "+", "dot": "."}
        return [(symbols.get(m.lastgroup) or _DIGIT_WORDS[m[0].lower()], start + m.start(), start + m.end()) for m in _SPELLED.finditer(match[0])]
    plain = {"at": "@", "dot": "."}.get(kind) or (chr(ord(match[0]) - 0xFEE0) if kind == "wide" else _LOOK_ALIKE[match[0]])
    return [(plain, start, end)]


def normalise(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """The text without disguises, and for each of its characters the source start and end; None if there are none."""
    parts, starts, ends, done = [], [], [], 0
    for match in _DISGUISE.finditer(text):
        parts.append(text[done : match.start()])
        same = np.arange(done, match.start())
        new = _rewritten(match)
        parts.append("".join(c for c, _, _ in new))
        starts += [same, [s for _, s, _ in new]]
        ends += [same + 1, [e for _, _, e in new]]
        done = match.end()
    if not parts:
        return None
    same = np.arange(done, len(text))
    return "".join([*parts, text[done:]]), np.concatenate([*starts, same]).astype(int), np.concatenate([*ends, same + 1]).astype(int)


def disguised(text: str, plain: dict[str, list[Span]]) -> dict[str, list[Span]]:
    """Identifiers that only show without disguises, at their source positions."""
    found: dict[str, list[Span]] = {kind: [] for kind in KINDS}
    if (clear := normalise(text)) is None:
        return found
    rewritten, starts, ends = clear
    for kind, spans in detect(rewritten).items():
        known = iter(plain[kind])
        near = next(known, None)
        for first, last in spans:
            start, end = int(starts[first]), int(ends[last - 1])
            while near and near[1] <= start:
                near = next(known, None)
            if not (near and near[0] < end):
                found[kind].append((start, end))
    return found


_SPAN = "struct<kind:string,start:int,end:int,disguised:boolean>"


def _search(text: str) -> list[dict]:
    plain = detect(text)
    both = [(s, KINDS.index(k), e, hidden) for hidden, found in ((False, plain), (True, disguised(text, plain))) for k, spans in found.items() for s, e in spans]
    return [{"kind": KINDS[k], "start": s, "end": e, "disguised": hidden} for s, k, e, hidden in sorted(both)]


def _mapped(docs: DataFrame, kept: Column, name: str, schema: T.DataType, result: Callable[[str], object]) -> DataFrame:
    """Column ``kept`` of each row beside what ``result`` makes of its text."""
    rows = docs.select(kept.alias("document"), F.col("text").cast("string").alias("text"))
    out = T.StructType([rows.schema["document"], T.StructField(name, schema)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kind = to_arrow_type(schema)
        for batch in batches:
            for piece in pieces(batch, "text"):
                values = pa.array([result(text) for text in piece.column("text").to_pylist()], kind)
                yield pa.record_batch([piece.column("document"), values], ["document", name])

    return rows.mapInArrow(run, out)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans``: kind, start, end and whether it was disguised, by start and then kind."""
    schema = T.ArrayType(T._parse_datatype_string(_SPAN))
    return _mapped(docs, F.col("doc_id"), "spans", schema, lambda text: _search(text or "")).withColumnRenamed("document", "doc_id")


def mask(text: str | None) -> str | None:
    """The text with each find replaced by its kind in angle brackets; overlapping finds become one."""
    if text is None:
        return None
    parts, done = [], 0
    for span in _search(text):
        if span["start"] >= done:
            parts += [text[done : span["start"]], f"<{span['kind'].upper()}>"]
        done = max(done, span["end"])
    return "".join([*parts, text[done:]])


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The documents with personal data in ``text`` replaced by its kind; null texts stay null, other columns as they are."""
    masked = _mapped(docs, F.struct("*"), "masked", T.StringType(), mask)
    return masked.select(*(F.col("masked").alias("text") if c == "text" else F.col("document")[c].alias(c) for c in docs.columns))
