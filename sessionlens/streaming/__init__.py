"""Session metrics over logs that keep arriving (Structured Streaming).

Sessions are event-time session windows keyed by visitor, closed by the
watermark: a session is emitted once, when no hit can extend it any more.
State lives in the query's checkpoint, so a stopped query resumes where it
left off and the file sink's commit log keeps every session written once.
"""
