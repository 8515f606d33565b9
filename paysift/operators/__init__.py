"""DataFrame -> DataFrame operators over the payment star."""
