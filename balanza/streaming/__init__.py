"""Transaction event path: parse, time, enrich and tag lines; checkpointed stream jobs; audit polling."""
