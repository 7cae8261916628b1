"""DataFrame-to-DataFrame transformations with no dependency on the system clock or storage paths."""
