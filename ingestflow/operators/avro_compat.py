"""Can data written under one Avro schema be read under another?

The rules are those of schema resolution in the Avro specification:

* primitives resolve to the same type or by promotion: int to long, float or
  double; long to float or double; float to double; string to bytes and
  bytes to string;
* records resolve when their unqualified names match; every reader field must
  exist in the writer (by name or alias) with a resolvable type, or have a
  default; writer fields the reader lacks are skipped;
* enums resolve when every writer symbol is a reader symbol, or the reader
  has a default; fixed types need the same name and size;
* arrays and maps resolve by their items and values;
* a writer union resolves when each of its branches does; a non-union writer
  resolves against a reader union when some reader branch accepts it.
"""

from __future__ import annotations

import json
from typing import Any

from ingestflow.operators.avro_schema import PRIMITIVES, _full_name, _Names

PROMOTIONS = {
    "int": {"long", "float", "double"},
    "long": {"float", "double"},
    "float": {"double"},
    "string": {"bytes"},
    "bytes": {"string"},
}


class _Resolver:
    def __init__(self, reader_doc: Any, writer_doc: Any) -> None:
        self.rnames, self.wnames = _Names(), _Names()
        self.rnames.collect(reader_doc, None)
        self.wnames.collect(writer_doc, None)
        self.assumed: set[tuple[str, str]] = set()

    @staticmethod
    def _resolve(node: Any, ns: str | None, names: _Names) -> tuple[Any, str | None]:
        while True:
            if isinstance(node, str) and node not in PRIMITIVES:
                target = names.resolve(node, ns)
                if target is None:
                    raise ValueError(f"undefined type {node}")
                return target, target["_ns"]
            if isinstance(node, dict) and isinstance(node.get("type"), (dict, list)):
                node = node["type"]
                continue
            if isinstance(node, dict) and node.get("type") in ("record", "error", "enum", "fixed") and "_full" not in node:
                full = _full_name(str(node.get("name")), node.get("namespace", ns))
                target = names.types.get(full, node)
                return target, target.get("_ns", ns)
            return node, ns

    @staticmethod
    def _kind(node: Any) -> str:
        if isinstance(node, list):
            return "union"
        if isinstance(node, str):
            return node
        return str(node.get("type"))

    def check(self, r: Any, rns: str | None, w: Any, wns: str | None, path: str) -> str | None:
        """None when writer ``w`` resolves to reader ``r``, else the first issue."""
        r, rns = self._resolve(r, rns, self.rnames)
        w, wns = self._resolve(w, wns, self.wnames)
        rk, wk = self._kind(r), self._kind(w)
        if wk == "union":
            for branch in w:
                issue = self.check(r, rns, branch, wns, path)
                if issue:
                    return issue
            return None
        if rk == "union":
            for branch in r:
                if self.check(branch, rns, w, wns, path) is None:
                    return None
            return f"{path}: no reader branch accepts {wk}"
        if rk in PRIMITIVES or wk in PRIMITIVES:
            if rk == wk or rk in PROMOTIONS.get(wk, set()):
                return None
            return f"{path}: {wk} cannot be read as {rk}"
        if rk != wk and not ({rk, wk} <= {"record", "error"}):
            return f"{path}: {wk} cannot be read as {rk}"
        if rk in ("array",):
            return self.check(r["items"], rns, w["items"], wns, f"{path}[]")
        if rk == "map":
            return self.check(r["values"], rns, w["values"], wns, f"{path}{{}}")
        rname, wname = str(r.get("name")).rsplit(".", 1)[-1], str(w.get("name")).rsplit(".", 1)[-1]
        if rname != wname and wname not in [str(a).rsplit(".", 1)[-1] for a in r.get("aliases", [])]:
            return f"{path}: {rk} {wname} cannot be read as {rname}"
        if rk == "fixed":
            return None if r.get("size") == w.get("size") else f"{path}: fixed size {w.get('size')} is not {r.get('size')}"
        if rk == "enum":
            missing = [s for s in w.get("symbols", []) if s not in r.get("symbols", [])]
            return None if not missing or "default" in r else f"{path}: enum symbol {missing[0]} is unknown to the reader"
        key = (r.get("_full", rname), w.get("_full", wname))
        if key in self.assumed:
            return None
        self.assumed.add(key)
        wfields = {f["name"]: f for f in w.get("fields", [])}
        for f in r.get("fields", []):
            sub = f"{path}.{f['name']}" if path else f["name"]
            match = wfields.get(f["name"]) or next((wfields[a] for a in f.get("aliases", []) if a in wfields), None)
            if match is None:
                if "default" not in f:
                    return f"{sub}: missing in the writer and has no default"
                continue
            issue = self.check(f["type"], rns, match["type"], wns, sub)
            if issue:
                return issue
        return None


def read_issue(reader: str | None, writer: str | None) -> str | None:
    """None when data written under ``writer`` can be read under ``reader``, else why not."""
    try:
        rdoc, wdoc = json.loads(reader), json.loads(writer)
    except (TypeError, ValueError):
        return "invalid schema"
    try:
        return _Resolver(rdoc, wdoc).check(rdoc, None, wdoc, None, "")
    except (ValueError, KeyError, TypeError, AttributeError, RecursionError) as e:
        return f"invalid schema: {e}"
