"""Model training and inference: the wait/buy/sell neural network, a linear baseline and market regime clustering."""
