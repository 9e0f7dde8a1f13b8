"""Schema drift: profile feed payloads, compare them with the documented schema and repair the differences."""
