['Lead', 'Position', 'Claim', 'Evidence', 'Concluding Statement', 'Counterclaim', 'Rebuttal']
