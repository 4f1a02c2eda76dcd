"""Per-file XML tokenizing used inside Spark tasks.

A log file is one row.  This module turns its text into a well-formedness flag
and, per ``Event`` element, the raw pieces the parsing rules need: the exact
source span, the EventID text, the creation-time text, the named ``Data``
values and the two plain child elements older exports use.  It makes no
decisions about aliases, cleaning or defaults; those are Spark expressions in
:mod:`authlens.sources.xml_logs`.

Python's expat parser (standard library) does the tokenizing, so
well-formedness follows the XML specification exactly: a bare '&', a
mismatched or cut-off tag anywhere in the file rejects the file, while
comments (including commented-out events) are ignored.
"""

from __future__ import annotations

from xml.parsers import expat

_WRAP_OPEN = b"<authlens-fragment-root>"
_WRAP_CLOSE = b"</authlens-fragment-root>"


def _local(name: str) -> str:
    return name.rsplit(" ", 1)[-1]


def _tag_end(buf: bytes, start: int) -> int:
    """Index just past the '>' closing the tag that begins at ``start`` (quotes respected)."""
    i, n, quote = start, len(buf), 0
    while i < n:
        c = buf[i]
        if quote:
            if c == quote:
                quote = 0
        elif c in (0x22, 0x27):
            quote = c
        elif c == 0x3E:
            return i + 1
        i += 1
    return n


class _Node:
    __slots__ = ("local", "attrs", "text", "children_seen", "event", "role")

    def __init__(self, local, attrs, event, role):
        self.local = local
        self.attrs = attrs
        self.text = []
        self.children_seen = False
        self.event = event
        self.role = role


def tokenize(content: str | None, fragment: bool) -> tuple[bool, list[dict]]:
    """Well-formedness and the Event records of one file.

    ``fragment`` wraps the text in one root element first, as decoded EVTX
    text is a run of elements without a root.
    """
    if content is None:
        return False, []
    body = content.encode("utf-8")
    data = _WRAP_OPEN + body + _WRAP_CLOSE if fragment else body
    parser = expat.ParserCreate("utf-8", " ")  # the text is decoded already, whatever it declares
    stack: list[_Node] = []
    events: list[dict] = []

    def start(name, attrs):
        local = _local(name)
        parent = stack[-1] if stack else None
        if parent is not None:
            parent.children_seen = True
        event = parent.event if parent is not None else None
        role = None
        if local == "Event":
            begin = parser.CurrentByteIndex
            tag_end = _tag_end(data, begin)
            self_closing = data[tag_end - 2:tag_end] == b"/>"
            event = {"start": begin, "end": tag_end if self_closing else None,
                     "event_id_text": None, "time_text": None, "data": [],
                     "child_user": None, "child_ip": None,
                     "_system": False, "_time": False, "_eid": False, "_edata": False}
            events.append(event)
            role = "event"
        elif parent is not None and event is not None:
            prole = parent.role
            if prole == "event" and local == "System" and not event["_system"]:
                event["_system"] = True
                role = "system"
            elif prole == "event" and local == "EventData" and not event["_edata"]:
                event["_edata"] = True
                role = "eventdata"
            elif prole == "system" and local == "TimeCreated" and not event["_time"]:
                event["_time"] = True
                role = "time"
                attr = _attr(attrs, "SystemTime")
                if attr:
                    event["time_text"] = attr
            elif prole == "system" and local == "EventID" and not event["_eid"]:
                event["_eid"] = True
                role = "eventid"
            elif prole == "eventdata" and local == "Data":
                role = "data"
            elif prole == "eventdata" and local == "TargetUserName" and event["child_user"] is None:
                role = "child_user"
            elif prole == "eventdata" and local == "IpAddress" and event["child_ip"] is None:
                role = "child_ip"
        stack.append(_Node(local, attrs, event, role))

    def end(name):
        node = stack.pop()
        event = node.event
        text = "".join(node.text)
        role = node.role
        if role == "event" and event["end"] is None:
            # The end tag starts here.
            event["end"] = _tag_end(data, parser.CurrentByteIndex)
        elif role == "time":
            if event["time_text"] is None:
                event["time_text"] = text
        elif role == "eventid":
            event["event_id_text"] = text
        elif role == "data":
            event["data"].append({"name": _attr(node.attrs, "Name") or "", "value": text})
        elif role == "child_user":
            event["child_user"] = text
        elif role == "child_ip":
            event["child_ip"] = text

    def chars(text):
        if stack:
            node = stack[-1]
            if not node.children_seen:
                node.text.append(text)

    parser.StartElementHandler = start
    parser.EndElementHandler = end
    parser.CharacterDataHandler = chars
    parser.buffer_text = True
    try:
        parser.Parse(data, True)
    except expat.ExpatError:
        return False, []
    out = []
    for pos, ev in enumerate(events, start=1):
        raw = data[ev["start"]:ev["end"]].decode("utf-8")
        out.append({
            "position": pos,
            "raw_event": raw,
            "event_id_text": ev["event_id_text"],
            "time_text": ev["time_text"],
            "has_system": ev["_system"],
            "data": ev["data"],
            "child_user": ev["child_user"],
            "child_ip": ev["child_ip"],
        })
    return True, out


def _attr(attrs: dict, local: str):
    if local in attrs:
        return attrs[local]
    for k, v in attrs.items():
        if _local(k) == local:
            return v
    return None
