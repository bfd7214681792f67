"""Verdicts on URLs by host and path rules with wildcards, all tried at once.

A rule names a host and the start of a path.  It fits the host itself and all its subdomains.  In both,
``*`` stands for any characters (in a host: within the host); a ``$`` at the end of a path asks for the end
of the URL's path.  Of all rules that fit, the longest wins, and of equally long ones the one that allows.

All rules together are one automaton whose states are bits: a state for each character of each rule, packed
into 64-bit words.  One shift and a few masks move all rules of a URL on by one character, and the URLs of
a batch move on together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickwatch.llm.arrays import U, blocks, text_bytes
from clickwatch.llm.shared import Shared

ALLOW, BLOCK = "allow", "block"


@dataclass(frozen=True)
class UrlRule:
    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


#: What URLs without a rule of their own are judged by: hosts of adverts, gambling, pills, adult and spam
#: sites, pages behind a login or a till, and files that hold no text.
COMMON_RULES = tuple(
    [UrlRule(BLOCK, host, "") for host in ("ads-*", "adserver*", "*casino*", "*-bets*", "*poker*", "*-pills*", "adult-*", "*porn*", "*spam*")]
    + [UrlRule(BLOCK, "*", f"*/{page}{end}") for page in ("login", "signin", "logout", "checkout", "cart", "wp-admin") for end in "/$"]
    + [UrlRule(BLOCK, "*", f"*.{kind}$") for kind in ("jpg", "jpeg", "png", "gif", "css", "js", "zip", "gz", "exe", "mp3", "mp4")]
)


class Automaton:
    """The rules as bit masks, for texts of a dot, the host, a slash and the path.

    Each rule has a start state, then one state for each character that it asks for.  A state that a wildcard
    follows stays on: on any character, or within a host on any but a slash.
    """

    def __init__(self, rules: tuple[UrlRule, ...]):
        moves: list[tuple[int, int]] = []  # a character and the state that it leads to
        anywhere, in_host, starts, self.ends = [], [], [], []
        size = 0
        for rule in rules:
            host, path = rule.host.lower().encode(), rule.path.encode()
            host = host[1:] if host.startswith(b"*") else b"." + host
            starts.append(size)
            in_host.append(size)  # subdomains
            for char, stays in [*((c, in_host) for c in host), (ord("/"), in_host), *((c, anywhere) for c in path.removesuffix(b"$"))]:
                if char == ord("*"):
                    stays.append(size)
                else:
                    size += 1
                    moves.append((char, size))
            if not path.endswith(b"$"):
                anywhere.append(size)
            self.ends.append(size)
            size += 1
        self.words = -(-size // 64)
        self.start = self._mask(starts)
        self.steps = np.stack([self._mask([s for char, s in moves if char == c]) for c in range(256)])
        self.stay = np.stack([self._mask(anywhere + in_host)] * 256)
        self.stay[ord("/")] = self._mask(anywhere)

    def _mask(self, states: list[int]) -> np.ndarray:
        out = np.zeros(self.words, U)
        for state in states:
            out[state // 64] |= U(1) << U(state % 64)
        return out

    def run(self, raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which rules fit each text, as a table of booleans."""
        size = np.diff(offsets)
        order = np.argsort(-size, kind="stable")
        at, left = offsets[:-1][order], -size[order]
        state = np.repeat(self.start[None], len(order), 0)
        for step in range(int(size.max(initial=0))):
            active = int(np.searchsorted(left, -step, "left"))
            now = state[:active]
            char = raw[at[:active] + step]
            moved = now << U(1)
            moved[:, 1:] |= now[:, :-1] >> U(63)
            state[:active] = (moved & self.steps[char]) | (now & self.stay[char])
        out = np.empty((len(order), len(self.ends)), bool)
        for rule, end in enumerate(self.ends):
            out[order, rule] = (state[:, end // 64] >> U(end % 64) & U(1)).astype(bool)
        return out


class RuleBook:
    """Rules in order of precedence, with their automaton."""

    def __init__(self, own: tuple[UrlRule, ...], common: tuple[UrlRule, ...]):
        by_length = lambda rules: sorted(set(rules), key=lambda r: (-len(r.name), r.verdict != ALLOW, r.name))
        self.own = len(set(own))
        self.rules = (*by_length(own), *by_length(common))
        self.automaton = Automaton(self.rules)


def _judge(batches: Iterator[pa.RecordBatch], book: RuleBook) -> Iterator[pa.RecordBatch]:
    names = pa.array([r.name for r in book.rules] + [None], pa.string())
    verdicts = pa.array([r.verdict for r in book.rules] + [ALLOW], pa.string())
    for block in blocks(batches, "canonical"):
        fits = book.automaton.run(*text_bytes(block.column("canonical")))
        first = np.where(fits.any(1), fits.argmax(1), len(book.rules)) if len(book.rules) else np.zeros(len(block), int)
        best = pa.array(first)
        yield pa.record_batch(
            {
                "row": block.column("row"),
                "host": block.column("host"),
                "path": block.column("path"),
                "rule": pc.if_else(pa.array(first < book.own), names.take(best), pa.scalar(None, pa.string())),
                "common_rule": pc.if_else(pa.array(first >= book.own), names.take(best), pa.scalar(None, pa.string())),
                "verdict": verdicts.take(best),
            }
        )


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(urls: DataFrame, rules: tuple[UrlRule, ...] = (), common: tuple[UrlRule, ...] = COMMON_RULES, url: str = "url") -> DataFrame:
    """``row`` (a struct with all columns of ``urls`` but the URL), ``host``, ``path``, ``rule``, ``common_rule`` and ``verdict``.

    ``rules`` come first: if one fits, the longest decides, and ``rule`` names it.  Otherwise the longest of
    the ``common`` rules that fit decides; a URL that no rule fits is allowed.  A null URL, and one without
    ``://``, has an empty host and path, which only rules that ask for nothing fit.
    """
    book = Shared(urls.sparkSession, RuleBook(tuple(rules), tuple(common)))
    others = [F.col(f"`{c}`") for c in urls.columns if c != url] or [F.lit(None).cast("int").alias("none")]
    host, path = host_of(F.col(url)), path_of(F.col(url))
    split = urls.select(F.struct(*others).alias("row"), host.alias("host"), path.alias("path"))
    split = split.withColumn("canonical", F.concat(F.lit("."), "host", F.lit("/"), "path"))
    row = split.schema["row"].dataType.simpleString()
    return split.mapInArrow(
        lambda b: _judge(b, book.value), f"row {row}, host string, path string, rule string, common_rule string, verdict string"
    )
