"""A small recurrent network that processes one feature per time step.

* ``network``: the forward and backward passes, and the fitted model
* ``training``: data-parallel training with a checkpoint after every epoch
"""
