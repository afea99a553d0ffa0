"""DataFrame-to-DataFrame operators: transforms, summaries, profiles, rankings, graphs, models."""
