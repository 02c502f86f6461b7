"""Jobs that follow a log as a stream and keep stored tables current.

Each takes a session, a data folder, the store to write to, and `runner.StreamOptions` as keywords.
By default it works through what has arrived, stops, and returns its table; run it again on the same
`out_dir` and it carries on from there. No late row is ever dropped, so the result does not depend
on arrival order, batching or restarts.
"""
