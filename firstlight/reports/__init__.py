"""Business reports on activations and active devices."""
