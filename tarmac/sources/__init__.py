"""Readers and writers: landed files, raw month partitions, exports."""
