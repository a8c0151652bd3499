"""DataFrame-to-DataFrame operators of tickframe."""
