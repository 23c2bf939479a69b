"""Output storage: plain file-based Spark tables, written so that reruns are always safe."""
