"""The retail model and the entry points that build, refresh, sample and report."""
