"""Toxicity classification using weak supervision (Ratner et al. 2016).

Many cheap voters (labelling functions) each flag some toxic texts. A generative label model fitted
to their votes over the whole corpus estimates their accuracies and correlations, and a linear
classifier is trained on its posterior labels.
"""
